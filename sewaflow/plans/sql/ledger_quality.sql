-- Postings breaking posting rules, with every rule broken.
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
ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY row_id) AS k FROM events) WHERE k = 1),
checked AS (
    SELECT p.row_id, p.txn_id, list_filter([
        CASE WHEN ev.event_id IS NULL THEN 'unknown_event' END,
        CASE WHEN ev.event_id IS NOT NULL AND ev.status IS DISTINCT FROM 'active' THEN 'inactive_event' END,
        CASE WHEN ev.event_id IS NOT NULL AND NOT coalesce(p.d BETWEEN ev.s AND ev.e, false) THEN 'bad_date' END,
        CASE WHEN ev.event_id IS NOT NULL AND NOT coalesce(list_contains(ev.accounts, p.for_account), false)
             THEN 'bad_account' END,
        CASE WHEN p.amount IS NULL OR p.amount < 0 THEN 'bad_amount' END,
        CASE WHEN p.typ IS NULL OR p.typ NOT IN ('IN', 'OUT') THEN 'bad_type' END
    ], lambda x: x IS NOT NULL) AS problems
    FROM postings p LEFT JOIN ev ON ev.event_id = p.event_id
)
SELECT row_id, txn_id, problems FROM checked WHERE len(problems) > 0
