-- The posting log followed by every posting request, appended by column name.
WITH top AS (SELECT coalesce(max(sheet_row), 0) AS m FROM event_txns)
SELECT txn_id, "timestamp", event_id, account_name, username, "date", "type", item, category, amount, total,
       for_account, receipt, sheet_row
FROM event_txns
UNION ALL
SELECT NULL, NULL, t.event_id, NULL, t.username, strftime(t."date", '%Y-%m-%d'), t."type", t.item, t.category,
       CAST(t.amount AS VARCHAR), NULL, t.for_account, t.receipt,
       top.m + row_number() OVER (ORDER BY t.request_id)
FROM txn_requests t, top
