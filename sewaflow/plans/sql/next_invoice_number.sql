-- Next free R-yyMM number for every month with orders.
WITH months AS (
    SELECT DISTINCT strftime(@ts("timestamp"), '%y%m') AS month FROM order_list WHERE @ts("timestamp") IS NOT NULL
),
counted AS (
    SELECT regexp_extract(@strip(invoice_num), '^R-([0-9]{4})([0-9]{3,})$', 1) AS month,
           TRY_CAST(regexp_extract(@strip(invoice_num), '^R-([0-9]{4})([0-9]{3,})$', 2) AS DECIMAL(38,0)) AS n
    FROM order_list
),
top AS (SELECT month, max(n) AS top FROM counted WHERE month <> '' GROUP BY month),
nxt AS (
    SELECT m.month, CAST(CAST(coalesce(t.top, 0) + 1 AS DECIMAL(38,0)) AS VARCHAR) AS s
    FROM months m LEFT JOIN top t ON t.month = m.month
)
SELECT month, 'R-' || month || CASE WHEN length(s) < 3 THEN lpad(s, 3, '0') ELSE s END AS next_num FROM nxt
