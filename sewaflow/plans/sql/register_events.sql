-- Decisions on event registrations.
WITH r AS (
    SELECT *, CASE
        WHEN event_name IS NULL OR @strip(event_name) = '' THEN 'no_name'
        WHEN account_types IS NULL OR len(account_types) = 0 THEN 'no_accounts'
        WHEN len(list_filter(account_types, lambda a: a IS NULL OR a NOT IN ('CASH', 'QR BANK', 'TNG', 'BNK1', 'BNK2', 'BNK3'))) > 0
            THEN 'bad_account'
        WHEN event_type IS NULL OR event_type NOT IN ('MEGA ARENA', 'FUN FEST') THEN 'bad_type'
        WHEN start_date IS NULL OR end_date IS NULL OR end_date < start_date THEN 'bad_dates'
    END AS reason
    FROM event_requests
)
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN 'EVT' || strftime(requested_at, '%Y%m%d%H%M%S') || '-' || CAST(request_id AS VARCHAR) END
           AS event_id,
       CASE WHEN reason IS NULL THEN CAST(datediff('day', start_date, end_date) + 1 AS INTEGER) END AS duration,
       CASE WHEN reason IS NULL THEN array_to_string(account_types, ',') END AS accounts,
       CASE WHEN reason IS NULL THEN 'active' END AS status
FROM r
