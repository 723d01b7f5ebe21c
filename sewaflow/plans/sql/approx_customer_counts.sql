-- Distinct customers per branch and delivery month (exact; the job's estimate is exact for small groups).
WITH rentals AS (
    SELECT sheet_row AS row_id, @date(delivery_date) AS delivery_date, branch, item_1, invoice_num, quotation_num,
           salesperson, bil_jam, nama_pelanggan, total AS total_text, @money(total) AS total,
           @money(outstanding_payment) AS outstanding_payment
    FROM invoice_list WHERE "TYPE" = 'INV-R'
)
SELECT branch, strftime(delivery_date, '%Y-%m') AS month,
       CAST(count(DISTINCT lower(@strip(nama_pelanggan))) AS DOUBLE) AS customers
FROM rentals GROUP BY 1, 2
