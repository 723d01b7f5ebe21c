-- Every day of March 2026 with its bookings' labels and colours in sheet order.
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
),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-03-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d)),
b AS (
    SELECT r.delivery_date AS day, r.row_id,
           coalesce(r.branch, 'Unknown') || ' - ' || coalesce(r.item_1, '') || ' - ' || coalesce(r.bil_jam, '')
               || ' - ' || coalesce(r.salesperson, '') AS label,
           coalesce(p.color, '#18c936') AS color
    FROM rentals r LEFT JOIN palette p ON p.branch = r.branch
    WHERE r.delivery_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
)
SELECT d.day,
       coalesce(list(b.label ORDER BY b.row_id) FILTER (WHERE b.row_id IS NOT NULL), []::VARCHAR[]) AS labels,
       coalesce(list(b.color ORDER BY b.row_id) FILTER (WHERE b.row_id IS NOT NULL), []::VARCHAR[]) AS colors,
       CAST(count(b.row_id) AS INTEGER) AS n
FROM days d LEFT JOIN b ON b.day = d.day
GROUP BY d.day
