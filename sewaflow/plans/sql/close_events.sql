-- Open events that ended before the report day, settled.
WITH ended AS (
    SELECT event_id, @pdate(e) AS end_date FROM (
        SELECT event_id, arg_min(struct_pack(e := end_date), sheet_row).e AS e FROM event_list WHERE status = 'active' GROUP BY 1
    ) WHERE @pdate(e) < DATE '2026-03-10'
),
b AS (
    SELECT event_id, sum(balance) AS balance, list(for_account ORDER BY for_account NULLS FIRST) FILTER (negative) AS overdrawn
    FROM @include(account_balances) GROUP BY 1
),
p AS (SELECT event_id, count(*) AS archived FROM (SELECT DISTINCT * FROM event_txns) GROUP BY 1)
SELECT event_id, end_date, coalesce(balance, 0) AS balance, coalesce(overdrawn, []) AS overdrawn, coalesce(archived, 0) AS archived
FROM ended LEFT JOIN b USING (event_id) LEFT JOIN p USING (event_id)
