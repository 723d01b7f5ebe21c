-- Per day of the report week and per stocked branch: booked products (sorted),
-- free products in sheet order with repeats, and the free count.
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
booked AS (
    SELECT DISTINCT r.delivery_date AS day, s.branch, s.product_name
    FROM rentals r JOIN stock s ON @strip(r.branch) = s.branch AND contains(upper(r.item_1), s.product_name)
    WHERE r.delivery_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-16' AND r.item_1 IS NOT NULL
),
flagged AS (
    SELECT d.day, s.row_id, s.branch, s.product_name, bk.product_name IS NOT NULL AS is_booked
    FROM stock s CROSS JOIN days d
    LEFT JOIN booked bk ON bk.day = d.day AND bk.branch = s.branch AND bk.product_name = s.product_name
)
SELECT day, branch,
       coalesce(list_sort(list_distinct(list(product_name) FILTER (WHERE is_booked))), []::VARCHAR[]) AS booked,
       coalesce(list(product_name ORDER BY row_id) FILTER (WHERE NOT is_booked), []::VARCHAR[]) AS available,
       CAST(count(*) FILTER (WHERE NOT is_booked) AS INTEGER) AS available_count
FROM flagged
GROUP BY day, branch
