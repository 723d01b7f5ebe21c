-- Quotations made, confirmed, lapsed and open at 2026-03-10 09:00, per month quoted and salesperson.
WITH quotes AS (
    SELECT strftime(@ts("timestamp"), '%Y-%m') AS month, salesperson, coalesce(type_status, '') AS status,
           coalesce(@date(expiry_date) < TIMESTAMP '2026-03-10 09:00:00', false) AS lapsed, coalesce(@money(total), 0) AS amount
    FROM order_list
)
SELECT month, salesperson, count(*) AS quoted, count(*) FILTER (status = 'Invoice') AS confirmed,
       count(*) FILTER (status = 'Quotation' AND lapsed) AS expired,
       count(*) FILTER (status = 'Quotation' AND NOT lapsed) AS open,
       coalesce(sum(amount) FILTER (status = 'Invoice'), 0) AS confirmed_total,
       count(*) FILTER (status = 'Invoice') / count(*) AS conversion
FROM quotes GROUP BY month, salesperson
