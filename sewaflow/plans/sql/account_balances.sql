-- Signed balance per open event and account.
WITH postings AS (
    SELECT sheet_row AS row_id, txn_id, @ts("timestamp") AS ts, event_id, account_name, @pdate("date") AS d,
           "type" AS typ, item, for_account, @money(amount) AS amount,
           coalesce(@money(amount), 0) AS amt,
           CASE WHEN "type" = 'IN' THEN coalesce(@money(amount), 0) ELSE -coalesce(@money(amount), 0) END AS signed
    FROM (SELECT DISTINCT * FROM event_txns)
),
events AS (
    SELECT sheet_row AS row_id, event_id, event_name, status, @pdate(start_date) AS s, @pdate(end_date) AS e,
           CASE WHEN account_types IS NULL OR @strip(account_types) = '' THEN []::VARCHAR[]
                ELSE list_filter(list_transform(string_split(account_types, ','), lambda t: @strip(t)), lambda t: t <> '')
           END AS accounts
    FROM (SELECT DISTINCT * FROM event_list)
),
open_events AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY row_id) AS rn FROM events WHERE status = 'active'
    ) WHERE rn = 1
),
balances AS (
    SELECT event_id, for_account, CAST(sum(signed) AS DECIMAL(38,2)) AS balance, sum(signed) < 0 AS negative
    FROM postings WHERE event_id IN (SELECT event_id FROM open_events) GROUP BY 1, 2
)
SELECT event_id, for_account, balance, negative FROM balances
