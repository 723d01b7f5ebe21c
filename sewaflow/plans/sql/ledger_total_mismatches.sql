-- Postings whose stored total disagrees with the signed amount.
WITH p AS (
    SELECT sheet_row AS row_id, event_id, txn_id, @money(total) AS stored,
           CAST(CASE WHEN "type" = 'IN' THEN coalesce(@money(amount), 0) ELSE -coalesce(@money(amount), 0) END
                AS DECIMAL(18,2)) AS signed
    FROM (SELECT DISTINCT * FROM event_txns)
)
SELECT row_id, event_id, txn_id, stored AS stored_total, signed AS signed_total,
       CASE WHEN stored IS NULL THEN 'missing' WHEN stored = -signed AND signed <> 0 THEN 'sign' ELSE 'amount' END AS issue
FROM p WHERE stored IS DISTINCT FROM signed
