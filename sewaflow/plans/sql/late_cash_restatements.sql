-- Event days whose figures changed by postings entered after the day.
WITH p AS (
    SELECT event_id, @pdate("date") AS day, item, coalesce(@money(amount), 0) AS amt, @ts("timestamp") AS entered,
           coalesce(@ts("timestamp") >= @pdate("date") + INTERVAL 1 DAY, true) AS late
    FROM (SELECT DISTINCT * FROM event_txns) WHERE item IN ('Sales', 'Expenses Event')
),
now AS @include(event_daily_cashflow),
night AS (
    SELECT event_id, day, count(*) FILTER (late) AS late, max(entered) FILTER (late) AS last_entry,
           round_even(coalesce(sum(amt) FILTER (item = 'Sales' AND NOT late), 0), 0) AS sales_then,
           -round_even(coalesce(sum(amt) FILTER (item = 'Expenses Event' AND NOT late), 0), 0) AS expenses_then
    FROM p GROUP BY ALL
)
SELECT event_id, day, late, sales_then, sales AS sales_now, expenses_then, expenses AS expenses_now, last_entry
FROM night JOIN now USING (event_id, day) WHERE late > 0
