-- Quotations not yet confirmed, flagged when expired.
WITH ord AS (
    SELECT sheet_row AS row_id, salesperson, quotation_num, type_status, @date(delivery_date) AS delivery_date,
           @date(expiry_date) AS expiry_date, @money(total) AS total
    FROM order_list
)
SELECT row_id, salesperson, quotation_num, delivery_date, expiry_date, total,
       coalesce(TIMESTAMP '2026-03-10 09:00:00' > CAST(expiry_date AS TIMESTAMP), false) AS expired
FROM ord WHERE type_status = 'Quotation'
