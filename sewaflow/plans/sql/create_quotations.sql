-- Decisions, numbers and prices of a batch of quotation requests.
WITH stock AS (
    SELECT sheet_row AS row_id, @strip(branch) AS branch, upper(@strip(product_name)) AS product_name
    FROM stock_list
    WHERE lower(@strip(active)) IN ('true', '1', 'yes') AND @strip(branch) <> '' AND @strip(product_name) <> ''
),
rentals AS (
    SELECT @date(delivery_date) AS day, @strip(branch) AS branch, upper(item_1) AS item
    FROM invoice_list WHERE "TYPE" = 'INV-R' AND item_1 IS NOT NULL
),
items AS (
    SELECT request_id, requested_at, branch, day, upper(@strip(it)) AS product FROM (
        SELECT request_id, requested_at, @strip(branch) AS branch, delivery_date AS day, unnest(items) AS it
        FROM quote_requests
    )
),
booked AS (
    SELECT DISTINCT r.day, s.branch, s.product_name AS product
    FROM rentals r JOIN stock s ON s.branch = r.branch AND contains(r.item, s.product_name)
    WHERE EXISTS (SELECT 1 FROM items i WHERE i.day = r.day AND i.branch = r.branch)
),
free AS (
    SELECT i.request_id,
           bool_and(EXISTS (SELECT 1 FROM stock s WHERE s.branch = i.branch AND s.product_name = i.product)
                    AND NOT EXISTS (SELECT 1 FROM booked b WHERE b.day = i.day AND b.branch = i.branch
                                    AND b.product = i.product)) AS all_free
    FROM items i GROUP BY 1
),
decided AS (
    SELECT q.*, CASE
        WHEN q.delivery_date IS NULL THEN 'no_delivery_date'
        WHEN q.items IS NULL OR len(q.items) = 0 THEN 'no_items'
        WHEN coalesce(q.bil_jam, '24 Jam') NOT IN ('6 Jam', '12 Jam', '24 Jam', '36 Jam', '48 Jam') THEN 'bad_duration'
        WHEN NOT coalesce(f.all_free, false) THEN 'unavailable'
    END AS reason
    FROM quote_requests q LEFT JOIN free f ON f.request_id = q.request_id
),
qtop AS (
    SELECT regexp_extract(@strip(quotation_num), '^Q-([0-9]{4})([0-9]{3,})$', 1) AS month,
           max(TRY_CAST(regexp_extract(@strip(quotation_num), '^Q-([0-9]{4})([0-9]{3,})$', 2) AS DECIMAL(38,0))) AS top
    FROM order_list GROUP BY 1
),
rtop AS (
    SELECT regexp_extract(@strip(invoice_num), '^R-([0-9]{4})([0-9]{3,})$', 1) AS month,
           max(TRY_CAST(regexp_extract(@strip(invoice_num), '^R-([0-9]{4})([0-9]{3,})$', 2) AS DECIMAL(38,0))) AS top
    FROM order_list GROUP BY 1
),
numbered AS (
    SELECT request_id, month,
           CAST(CAST(coalesce(qt, 0) + rk AS DECIMAL(38,0)) AS VARCHAR) AS qn,
           CAST(CAST(coalesce(rt, 0) + rk AS DECIMAL(38,0)) AS VARCHAR) AS rn
    FROM (
        SELECT d.request_id, strftime(d.requested_at, '%y%m') AS month, q.top AS qt, r.top AS rt,
               row_number() OVER (PARTITION BY strftime(d.requested_at, '%y%m') ORDER BY d.requested_at, d.request_id) AS rk
        FROM decided d
        LEFT JOIN qtop q ON q.month = strftime(d.requested_at, '%y%m') AND q.month <> ''
        LEFT JOIN rtop r ON r.month = strftime(d.requested_at, '%y%m') AND r.month <> ''
        WHERE d.reason IS NULL
    )
),
priced AS (
    SELECT request_id, subtotal,
           CAST(CASE WHEN coalesce(tax_on, true) THEN round_even(subtotal * 0.08, 2) ELSE 0 END AS DECIMAL(18,2)) AS tax
    FROM (
        SELECT request_id, tax_on,
               CAST(coalesce(harga_1, 0) + coalesce(harga_2, CASE drop_point WHEN 'Kelantan' THEN 50 WHEN 'Nilai' THEN 80
                    WHEN 'Kulai' THEN 50 WHEN 'Johor' THEN 100 ELSE 0 END) + coalesce(harga_3, 0) AS DECIMAL(18,2)) AS subtotal
        FROM decided WHERE reason IS NULL
    )
),
acc_items AS (
    SELECT i.* FROM items i JOIN decided d ON d.request_id = i.request_id WHERE d.reason IS NULL
),
conflicts AS (
    SELECT DISTINCT a.request_id FROM acc_items a JOIN acc_items b
      ON a.branch = b.branch AND a.day = b.day AND a.product = b.product
     AND (b.requested_at < a.requested_at OR (b.requested_at = a.requested_at AND b.request_id < a.request_id))
)
SELECT d.request_id, d.reason IS NULL AS accepted, d.reason,
       d.reason IS NULL AND c.request_id IS NOT NULL AS conflict,
       CASE WHEN d.reason IS NULL THEN 'Q-' || n.month || CASE WHEN length(n.qn) < 3 THEN lpad(n.qn, 3, '0') ELSE n.qn END END
           AS quotation_num,
       CASE WHEN d.reason IS NULL THEN 'R-' || n.month || CASE WHEN length(n.rn) < 3 THEN lpad(n.rn, 3, '0') ELSE n.rn END END
           AS invoice_num,
       p.subtotal, p.tax, CAST(p.subtotal + p.tax AS DECIMAL(18,2)) AS total,
       CASE WHEN d.reason IS NULL THEN CAST(CAST(d.requested_at AS DATE) + INTERVAL 5 DAY AS DATE) END AS expiry_date
FROM decided d
LEFT JOIN numbered n ON n.request_id = d.request_id
LEFT JOIN priced p ON p.request_id = d.request_id
LEFT JOIN conflicts c ON c.request_id = d.request_id
