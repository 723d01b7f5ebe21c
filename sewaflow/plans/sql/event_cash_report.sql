-- The cash page returns the event totals.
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
event_day AS (
    SELECT event_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day
    FROM open_events WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e
),
daily AS (
    SELECT x.event_id, x.day,
           CAST(round_even(coalesce(sa, 0), 0) AS DECIMAL(38,2)) AS sales,
           CAST(-round_even(coalesce(ex, 0), 0) AS DECIMAL(38,2)) AS expenses
    FROM event_day x LEFT JOIN (
        SELECT event_id, d AS day, sum(amt) FILTER (WHERE item = 'Sales') AS sa,
               sum(amt) FILTER (WHERE item = 'Expenses Event') AS ex
        FROM postings GROUP BY 1, 2
    ) y ON y.event_id = x.event_id AND y.day = x.day
),
balances AS (
    SELECT event_id, for_account, CAST(sum(signed) AS DECIMAL(38,2)) AS balance, sum(signed) < 0 AS negative
    FROM postings WHERE event_id IN (SELECT event_id FROM open_events) GROUP BY 1, 2
)
SELECT o.event_id,
       CAST(coalesce(d.s, 0) AS DECIMAL(38,2)) AS sales,
       CAST(coalesce(d.e, 0) AS DECIMAL(38,2)) AS expenses,
       CAST(coalesce(b.b, 0) AS DECIMAL(38,2)) AS balance
FROM open_events o
LEFT JOIN (SELECT event_id, sum(sales) AS s, abs(sum(expenses)) AS e FROM daily GROUP BY 1) d ON d.event_id = o.event_id
LEFT JOIN (SELECT event_id, sum(balance) AS b FROM balances GROUP BY 1) b ON b.event_id = o.event_id
