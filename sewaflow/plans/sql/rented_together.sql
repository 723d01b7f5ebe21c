-- Pairs of products that rentals name together.
WITH named AS (
    SELECT DISTINCT sheet_row, product FROM (
        SELECT sheet_row, upper(@strip(unnest(string_split(item_1, ',')))) AS product FROM invoice_list WHERE "TYPE" = 'INV-R'
    ) WHERE product IN (
        SELECT upper(@strip(product_name)) FROM stock_list
        WHERE lower(@strip(active)) IN ('true', '1', 'yes') AND @strip(branch) <> '' AND @strip(product_name) <> ''
    )
),
single AS (SELECT product, count(*) AS n FROM named GROUP BY 1)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS together, any_value(x.n) AS rentals_a, any_value(y.n) AS rentals_b,
       count(*) * (SELECT count(DISTINCT sheet_row) FROM named) / (any_value(x.n) * any_value(y.n)) AS lift
FROM named a JOIN named b ON a.sheet_row = b.sheet_row AND a.product < b.product
JOIN single x ON x.product = a.product JOIN single y ON y.product = b.product
GROUP BY 1, 2
