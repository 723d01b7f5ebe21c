-- Rentals of the six months ending at the latest delivery month.
WITH rentals AS (
    SELECT sheet_row AS row_id, @date(delivery_date) AS delivery_date, branch, item_1, invoice_num, quotation_num,
           salesperson, bil_jam, nama_pelanggan, total AS total_text, @money(total) AS total,
           @money(outstanding_payment) AS outstanding_payment
    FROM invoice_list WHERE "TYPE" = 'INV-R'
),
latest AS (SELECT max(date_trunc('month', delivery_date)) AS m FROM rentals)
SELECT row_id, delivery_date, salesperson, branch, total
FROM rentals, latest
WHERE date_trunc('month', delivery_date) BETWEEN latest.m - INTERVAL 5 MONTH AND latest.m
