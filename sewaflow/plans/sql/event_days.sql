-- One row per day of each event (first row per id, any status).
WITH ev AS (
    SELECT * FROM (
        SELECT event_id, @pdate(start_date) AS s, @pdate(end_date) AS e,
               row_number() OVER (PARTITION BY event_id ORDER BY sheet_row) AS rn
        FROM event_list
    ) WHERE rn = 1
)
SELECT event_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day,
       CAST(datediff('day', s, e) + 1 AS INTEGER) AS duration
FROM ev WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e
