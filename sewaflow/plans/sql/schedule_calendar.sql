-- Schedule entries with branch colour and details per dated rental.
WITH rentals AS (
    SELECT sheet_row AS row_id, @date(delivery_date) AS delivery_date, branch, item_1, invoice_num, quotation_num,
           salesperson, bil_jam, nama_pelanggan, total AS total_text, @money(total) AS total,
           @money(outstanding_payment) AS outstanding_payment
    FROM invoice_list WHERE "TYPE" = 'INV-R'
),
firsts AS (SELECT branch, min(row_id) AS first_row FROM rentals GROUP BY branch),
colors AS (
    SELECT branch, first_row, CAST(row_number() OVER (ORDER BY first_row) AS INTEGER) AS slot FROM firsts
),
palette AS (
    SELECT branch, first_row, slot,
           CASE WHEN branch IS NULL THEN '#18c936' WHEN slot = 1 THEN '#18c936' WHEN slot = 2 THEN '#f39c12'
                WHEN slot = 3 THEN '#3498db' WHEN slot = 4 THEN '#9b59b6' WHEN slot = 5 THEN '#e74c3c'
                ELSE '#18c936' END AS color
    FROM colors
)
SELECT r.row_id,
       CASE WHEN coalesce(r.item_1, '') = '' AND coalesce(r.bil_jam, '') = '' THEN coalesce(r.branch, 'Unknown')
            ELSE coalesce(r.item_1, '') || ' - ' || coalesce(r.bil_jam, '') END AS title,
       strftime(r.delivery_date, '%Y-%m-%d') AS start, strftime(r.delivery_date, '%Y-%m-%d') AS "end",
       coalesce(p.color, '#18c936') AS color,
       struct_pack(quotation := coalesce(r.invoice_num, ''), salesperson := coalesce(r.salesperson, ''),
                   total := coalesce(CAST(r.total AS DOUBLE), 0.0), branch := coalesce(r.branch, 'Unknown')) AS props
FROM rentals r LEFT JOIN palette p ON p.branch = r.branch
WHERE r.delivery_date IS NOT NULL
