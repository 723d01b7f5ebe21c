-- Event rows open for posting.
SELECT sheet_row AS row_id, event_id, event_name FROM event_list WHERE status = 'active'
