-- Booked catalogue products of each day with their first sheet row.
WITH stock AS (
    SELECT sheet_row AS row_id, @strip(branch) AS branch, upper(@strip(product_name)) AS product_name
    FROM stock_list
    WHERE lower(@strip(active)) IN ('true', '1', 'yes') AND @strip(branch) <> '' AND @strip(product_name) <> ''
),
rentals AS (
    SELECT sheet_row AS row_id, @date(delivery_date) AS delivery_date, branch, item_1, invoice_num, quotation_num,
           salesperson, bil_jam, nama_pelanggan, total AS total_text, @money(total) AS total,
           @money(outstanding_payment) AS outstanding_payment
    FROM invoice_list WHERE "TYPE" = 'INV-R'
),
booked_all AS (
    SELECT DISTINCT r.delivery_date AS day, s.product_name
    FROM rentals r JOIN (SELECT DISTINCT product_name FROM stock) s ON contains(upper(r.item_1), s.product_name)
    WHERE r.delivery_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-16' AND r.item_1 IS NOT NULL
)
SELECT b.day, b.product_name, p.position
FROM booked_all b JOIN (SELECT product_name, min(row_id) AS position FROM stock GROUP BY product_name) p
  ON p.product_name = b.product_name
