-- The event sheet typed; identical rows once.
SELECT sheet_row AS row_id, event_id, @ts("timestamp") AS "timestamp", created_by, event_name, job_number, event_type,
       @pdate(start_date) AS start_date, @pdate(end_date) AS end_date,
       CASE WHEN regexp_full_match(@strip(duration), '-?[0-9]+') THEN TRY_CAST(@strip(duration) AS INTEGER) END AS duration,
       CASE WHEN account_types IS NULL OR @strip(account_types) = '' THEN []::VARCHAR[]
            ELSE list_filter(list_transform(string_split(account_types, ','), lambda t: @strip(t)), lambda t: t <> '') END
           AS account_types,
       status
FROM (SELECT DISTINCT * FROM event_list)
