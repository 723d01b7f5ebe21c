-- Row counts of the dashboard's reports.
SELECT 'dashboard_kpis' AS report, CAST(1 AS BIGINT) AS rows
UNION ALL SELECT 'upcoming_rentals', count(*) FROM @include(upcoming_rentals)
UNION ALL SELECT 'branch_sales', count(*) FROM @include(branch_sales)
UNION ALL SELECT 'salesperson_monthly', count(*) FROM @include(salesperson_monthly)
UNION ALL SELECT 'salesperson_pivot', count(DISTINCT month) FROM @include(salesperson_monthly) WHERE salesperson IS NOT NULL
UNION ALL SELECT 'outstanding_invoices', count(*) FROM @include(outstanding_invoices)
UNION ALL SELECT 'monthly_revenue', count(*) FROM @include(monthly_revenue)
