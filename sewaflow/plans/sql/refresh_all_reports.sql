-- Row counts of every output of the nightly refresh.
SELECT 'clean_invoice_list' AS output, count(*) AS rows FROM @include(clean_invoice_list)
UNION ALL SELECT 'clean_order_list', count(*) FROM @include(clean_order_list)
UNION ALL SELECT 'clean_stock_list', count(*) FROM @include(clean_stock_list)
UNION ALL SELECT 'clean_event_list', count(*) FROM @include(clean_event_list)
UNION ALL SELECT 'clean_event_txns', count(*) FROM @include(clean_event_txns)
UNION ALL SELECT 'sales_dashboard', count(*) FROM @include(sales_dashboard)
UNION ALL SELECT 'salesperson_worklists', count(*) FROM @include(salesperson_worklists)
UNION ALL SELECT 'availability_summary', count(*) FROM @include(availability_summary)
UNION ALL SELECT 'schedule_calendar', count(*) FROM @include(schedule_calendar)
UNION ALL SELECT 'public_calendar', count(*) FROM @include(public_calendar)
UNION ALL SELECT 'month_grid', count(*) FROM @include(month_grid)
UNION ALL SELECT 'event_cash_report', count(*) FROM @include(event_cash_report)
