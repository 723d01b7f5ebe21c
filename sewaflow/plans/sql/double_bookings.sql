-- Stocked products that two or more rentals name for the same branch and day.
WITH claims AS (
    SELECT DISTINCT sheet_row, type_status, @date(delivery_date) AS day, @strip(branch) AS branch,
           upper(@strip(unnest(string_split(item_1, ',')))) AS product_name
    FROM invoice_list WHERE "TYPE" = 'INV-R'
),
stock AS (
    SELECT DISTINCT @strip(branch) AS branch, upper(@strip(product_name)) AS product_name FROM stock_list
    WHERE lower(@strip(active)) IN ('true', '1', 'yes') AND @strip(branch) <> '' AND @strip(product_name) <> ''
)
SELECT day, branch, product_name, count(*) AS rentals, count(*) FILTER (type_status = 'Invoice') AS invoices,
       list(sheet_row ORDER BY sheet_row) AS row_ids
FROM claims JOIN stock USING (branch, product_name)
WHERE day IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
