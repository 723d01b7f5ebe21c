-- One public entry per dated rental.
WITH rentals AS (
    SELECT sheet_row AS row_id, @date(delivery_date) AS delivery_date, branch, item_1, invoice_num, quotation_num,
           salesperson, bil_jam, nama_pelanggan, total AS total_text, @money(total) AS total,
           @money(outstanding_payment) AS outstanding_payment
    FROM invoice_list WHERE "TYPE" = 'INV-R'
)
SELECT row_id, coalesce(item_1, '') || ' (' || coalesce(invoice_num, '') || ')' AS title,
       strftime(delivery_date, '%Y-%m-%d') AS start, strftime(delivery_date, '%Y-%m-%d') AS "end",
       '#4caf50' AS background_color, '#4caf50' AS border_color, '#ffffff' AS text_color
FROM rentals WHERE delivery_date IS NOT NULL
