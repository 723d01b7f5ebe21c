-- Catalogue products named by no booking of each day.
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
days AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-03-10', DATE '2026-03-17', INTERVAL 1 DAY) t(d)
),
booked_all AS (
    SELECT DISTINCT r.delivery_date AS day, s.product_name
    FROM rentals r JOIN (SELECT DISTINCT product_name FROM stock) s ON contains(upper(r.item_1), s.product_name)
    WHERE r.delivery_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-16' AND r.item_1 IS NOT NULL
)
SELECT d.day, p.product_name
FROM (SELECT DISTINCT product_name FROM stock) p CROSS JOIN days d
WHERE NOT EXISTS (SELECT 1 FROM booked_all b WHERE b.day = d.day AND b.product_name = p.product_name)
