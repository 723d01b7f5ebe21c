-- The posting log typed; identical rows once.
SELECT sheet_row AS row_id, txn_id, @ts("timestamp") AS "timestamp", event_id, account_name, username,
       @pdate("date") AS "date", "type", item, category, @money(amount) AS amount, @money(total) AS total,
       for_account, receipt
FROM (SELECT DISTINCT * FROM event_txns)
