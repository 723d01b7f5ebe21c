-- Rentals delivered on each day of the week.
WITH rentals AS (
    SELECT sheet_row AS row_id, @date(delivery_date) AS delivery_date, branch, item_1, invoice_num, quotation_num,
           salesperson, bil_jam, nama_pelanggan, total AS total_text, @money(total) AS total,
           @money(outstanding_payment) AS outstanding_payment
    FROM invoice_list WHERE "TYPE" = 'INV-R'
)
SELECT delivery_date AS day, row_id, branch, item_1 FROM rentals
WHERE delivery_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-16'
