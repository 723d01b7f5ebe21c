-- Dated rentals per delivery day.
WITH rentals AS (
    SELECT sheet_row AS row_id, @date(delivery_date) AS delivery_date, branch, item_1, invoice_num, quotation_num,
           salesperson, bil_jam, nama_pelanggan, total AS total_text, @money(total) AS total,
           @money(outstanding_payment) AS outstanding_payment
    FROM invoice_list WHERE "TYPE" = 'INV-R'
)
SELECT delivery_date AS day, list(row_id ORDER BY row_id) AS row_ids, CAST(count(*) AS INTEGER) AS n
FROM rentals WHERE delivery_date IS NOT NULL GROUP BY delivery_date
