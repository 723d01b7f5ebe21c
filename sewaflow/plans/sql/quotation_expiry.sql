-- Five days after the request's calendar day.
SELECT request_id, CAST(CAST(requested_at AS DATE) + INTERVAL 5 DAY AS DATE) AS expiry_date FROM quote_requests
