-- Rentals delivered in the week after 2026-03-10 09:00:00.
WITH rentals AS (
    SELECT sheet_row AS row_id, @date(delivery_date) AS delivery_date, branch, item_1, invoice_num, quotation_num,
           salesperson, bil_jam, nama_pelanggan, total AS total_text, @money(total) AS total,
           @money(outstanding_payment) AS outstanding_payment
    FROM invoice_list WHERE "TYPE" = 'INV-R'
)
SELECT row_id, delivery_date, branch, item_1, nama_pelanggan, salesperson FROM rentals
WHERE CAST(delivery_date AS TIMESTAMP) BETWEEN TIMESTAMP '2026-03-10 09:00:00' AND TIMESTAMP '2026-03-17 09:00:00'
