-- Delivery dates and creation times of both document sheets, per row.
SELECT 'invoice_list' AS source, sheet_row AS row_id, delivery_date AS delivery_raw,
       @date(delivery_date) AS delivery_date, @ts("timestamp") AS created
FROM invoice_list
UNION ALL
SELECT 'order_list', sheet_row, delivery_date, @date(delivery_date), @ts("timestamp")
FROM order_list
