-- Each order's items checked against the catalogue of its resolved branch.
WITH stock AS (
    SELECT sheet_row AS row_id, @strip(branch) AS branch, upper(@strip(product_name)) AS product_name
    FROM stock_list
    WHERE lower(@strip(active)) IN ('true', '1', 'yes') AND @strip(branch) <> '' AND @strip(product_name) <> ''
),
orders AS (
    SELECT o.sheet_row AS row_id, o.item_1,
           CASE WHEN EXISTS (SELECT 1 FROM stock s WHERE s.branch = @strip(o.branch)) THEN @strip(o.branch)
                ELSE (SELECT min(branch) FROM stock) END AS branch
    FROM order_list o
),
items AS (
    SELECT row_id, branch, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS item
    FROM (SELECT row_id, branch,
                 CASE WHEN item_1 IS NULL OR @strip(item_1) = '' THEN []::VARCHAR[]
                      ELSE list_transform(string_split(item_1, ','), lambda t: @strip(t)) END AS toks
          FROM orders)
)
SELECT i.row_id, i.position, i.item, i.branch,
       EXISTS (SELECT 1 FROM stock s WHERE s.branch = i.branch AND s.product_name = upper(i.item)) AS in_catalog
FROM items i
