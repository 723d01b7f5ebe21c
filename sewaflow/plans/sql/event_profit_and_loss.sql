-- Sales, expenses and profit by category of each event, with subtotals.
WITH p AS (
    SELECT event_id, nullif(upper(@strip(category)), '') AS category, item, coalesce(@money(amount), 0) AS amt
    FROM (SELECT DISTINCT * FROM event_txns) WHERE item IN ('Sales', 'Expenses Event')
),
e AS (SELECT event_id, nullif(upper(@strip(arg_min(struct_pack(t := event_type), sheet_row).t)), '') AS event_type FROM event_list GROUP BY 1)
SELECT CASE grouping(event_type, event_id, category) WHEN 0 THEN 'category' WHEN 1 THEN 'event' WHEN 3 THEN 'type' ELSE 'all' END AS level,
       event_type, event_id, category,
       coalesce(sum(amt) FILTER (item = 'Sales'), 0) AS sales, coalesce(sum(amt) FILTER (item = 'Expenses Event'), 0) AS expenses,
       coalesce(sum(amt) FILTER (item = 'Sales'), 0) - coalesce(sum(amt) FILTER (item = 'Expenses Event'), 0) AS profit
FROM p JOIN e USING (event_id)
GROUP BY ROLLUP (event_type, event_id, category)
