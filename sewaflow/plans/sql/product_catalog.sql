-- Each branch's products in sheet order with repeats.
WITH stock AS (
    SELECT sheet_row AS row_id, @strip(branch) AS branch, upper(@strip(product_name)) AS product_name
    FROM stock_list
    WHERE lower(@strip(active)) IN ('true', '1', 'yes') AND @strip(branch) <> '' AND @strip(product_name) <> ''
)
SELECT branch, list(product_name ORDER BY row_id) AS products, CAST(count(*) AS INTEGER) AS n
FROM stock GROUP BY branch
