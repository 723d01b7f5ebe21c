-- The three work lists of every salesperson.
WITH inv AS (
    SELECT sheet_row AS row_id, salesperson, invoice_num, type_status, @date(delivery_date) AS delivery_date,
           @money(total) AS total, @money(outstanding_payment) AS outstanding_payment
    FROM invoice_list
),
ord AS (
    SELECT sheet_row AS row_id, salesperson, quotation_num, type_status, @date(delivery_date) AS delivery_date,
           @date(expiry_date) AS expiry_date, @money(total) AS total
    FROM order_list
)
SELECT 'to_deliver' AS list, row_id, salesperson, invoice_num AS doc_num, delivery_date, CAST(NULL AS BOOLEAN) AS expired
FROM inv WHERE type_status = 'Invoice' AND outstanding_payment > 0 AND CAST(delivery_date AS TIMESTAMP) > TIMESTAMP '2026-03-10 09:00:00'
UNION ALL
SELECT 'pending_payment', row_id, salesperson, invoice_num, delivery_date, NULL
FROM inv WHERE type_status = 'Invoice' AND outstanding_payment > 0 AND CAST(delivery_date AS TIMESTAMP) <= TIMESTAMP '2026-03-10 09:00:00'
UNION ALL
SELECT 'open_quotation', row_id, salesperson, quotation_num, delivery_date,
       coalesce(TIMESTAMP '2026-03-10 09:00:00' > CAST(expiry_date AS TIMESTAMP), false)
FROM ord WHERE type_status = 'Quotation'
