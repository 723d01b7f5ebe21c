-- (rental row, catalogue product) for every catalogue name found in the rental's items.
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
)
SELECT r.row_id, s.product_name
FROM rentals r JOIN (SELECT DISTINCT product_name FROM stock) s ON contains(upper(r.item_1), s.product_name)
WHERE r.item_1 IS NOT NULL
