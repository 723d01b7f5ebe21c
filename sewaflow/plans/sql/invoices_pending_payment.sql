-- Owed invoices whose delivery is at or before the report clock.
WITH inv AS (
    SELECT sheet_row AS row_id, salesperson, invoice_num, type_status, @date(delivery_date) AS delivery_date,
           @money(total) AS total, @money(outstanding_payment) AS outstanding_payment
    FROM invoice_list
)
SELECT row_id, salesperson, invoice_num, delivery_date, total, outstanding_payment FROM inv
WHERE type_status = 'Invoice' AND outstanding_payment > 0 AND CAST(delivery_date AS TIMESTAMP) <= TIMESTAMP '2026-03-10 09:00:00'
