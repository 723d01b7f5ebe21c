-- Share of stock-row days booked per branch over March 2026.
WITH stock AS (
    SELECT sheet_row AS row_id, @strip(branch) AS branch, upper(@strip(product_name)) AS product_name
    FROM stock_list
    WHERE lower(@strip(active)) IN ('true', '1', 'yes') AND @strip(branch) <> '' AND @strip(product_name) <> ''
),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-03-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d)),
booked AS (
    SELECT DISTINCT @date(r.delivery_date) AS day, s.branch, s.product_name
    FROM invoice_list r JOIN stock s ON @strip(r.branch) = s.branch AND contains(upper(r.item_1), s.product_name)
    WHERE r."TYPE" = 'INV-R' AND r.item_1 IS NOT NULL
      AND @date(r.delivery_date) BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
)
SELECT s.branch, count(*) AS product_days, count(b.day) AS booked_days, count(b.day) / count(*) AS utilisation
FROM stock s CROSS JOIN days d
LEFT JOIN booked b ON b.day = d.day AND b.branch = s.branch AND b.product_name = s.product_name
GROUP BY s.branch
