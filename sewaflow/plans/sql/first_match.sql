-- Each active event name resolved to its first active row.
SELECT event_name, arg_min(event_id, sheet_row) AS event_id, min(sheet_row) AS row_id
FROM event_list WHERE status = 'active' AND event_name IS NOT NULL GROUP BY event_name
