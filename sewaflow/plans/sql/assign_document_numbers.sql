-- Quotation and invoice numbers continuing each month's stored counters.
WITH q AS (
    SELECT regexp_extract(@strip(quotation_num), '^Q-([0-9]{4})([0-9]{3,})$', 1) AS month,
           max(TRY_CAST(regexp_extract(@strip(quotation_num), '^Q-([0-9]{4})([0-9]{3,})$', 2) AS DECIMAL(38,0))) AS top
    FROM order_list GROUP BY 1
),
r AS (
    SELECT regexp_extract(@strip(invoice_num), '^R-([0-9]{4})([0-9]{3,})$', 1) AS month,
           max(TRY_CAST(regexp_extract(@strip(invoice_num), '^R-([0-9]{4})([0-9]{3,})$', 2) AS DECIMAL(38,0))) AS top
    FROM order_list GROUP BY 1
),
ranked AS (
    SELECT request_id, strftime(requested_at, '%y%m') AS month,
           row_number() OVER (PARTITION BY strftime(requested_at, '%y%m') ORDER BY requested_at, request_id) AS rk
    FROM quote_requests
),
n AS (
    SELECT x.request_id, x.month,
           CAST(CAST(coalesce(q.top, 0) + x.rk AS DECIMAL(38,0)) AS VARCHAR) AS qn,
           CAST(CAST(coalesce(r.top, 0) + x.rk AS DECIMAL(38,0)) AS VARCHAR) AS rn
    FROM ranked x LEFT JOIN q ON q.month = x.month AND q.month <> '' LEFT JOIN r ON r.month = x.month AND r.month <> ''
)
SELECT request_id,
       'Q-' || month || CASE WHEN length(qn) < 3 THEN lpad(qn, 3, '0') ELSE qn END AS quotation_num,
       'R-' || month || CASE WHEN length(rn) < 3 THEN lpad(rn, 3, '0') ELSE rn END AS invoice_num
FROM n
