-- Money owed per salesperson, branch and age since delivery at 2026-03-10 09:00:00.
WITH owed AS (
    SELECT salesperson, branch, @date(delivery_date) AS d, @money(outstanding_payment) AS o
    FROM invoice_list WHERE type_status = 'Invoice' AND @money(outstanding_payment) > 0
)
SELECT salesperson, branch,
       CASE WHEN d IS NULL THEN 'undated'
            WHEN CAST(d AS TIMESTAMP) > TIMESTAMP '2026-03-10 09:00:00' THEN 'not_due'
            WHEN datediff('day', d, DATE '2026-03-10') <= 30 THEN '0-30'
            WHEN datediff('day', d, DATE '2026-03-10') <= 60 THEN '31-60'
            WHEN datediff('day', d, DATE '2026-03-10') <= 90 THEN '61-90'
            ELSE 'over_90' END AS bucket,
       count(*) AS invoices, CAST(sum(o) AS DECIMAL(38,2)) AS outstanding
FROM owed GROUP BY 1, 2, 3
