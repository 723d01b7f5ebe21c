-- Headline figures for the month of 2026-03-10 09:00:00.
WITH rentals AS (
    SELECT sheet_row AS row_id, @date(delivery_date) AS delivery_date, branch, item_1, invoice_num, quotation_num,
           salesperson, bil_jam, nama_pelanggan, total AS total_text, @money(total) AS total,
           @money(outstanding_payment) AS outstanding_payment
    FROM invoice_list WHERE "TYPE" = 'INV-R'
)
SELECT count(*) FILTER (WHERE CAST(delivery_date AS TIMESTAMP) >= TIMESTAMP '2026-03-01 09:00:00') AS orders,
       CAST(coalesce(sum(coalesce(total, 0)) FILTER (
           WHERE CAST(delivery_date AS TIMESTAMP) >= TIMESTAMP '2026-03-01 09:00:00'), 0) AS DECIMAL(38,2)) AS sales,
       CAST(coalesce(sum(coalesce(outstanding_payment, 0)), 0) AS DECIMAL(38,2)) AS outstanding,
       count(*) FILTER (WHERE CAST(delivery_date AS TIMESTAMP)
           BETWEEN TIMESTAMP '2026-03-10 09:00:00' AND TIMESTAMP '2026-03-17 09:00:00') AS upcoming
FROM rentals
