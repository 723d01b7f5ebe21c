-- Retry-stable ids of new events and postings.
SELECT 'event' AS kind, request_id, 'EVT' || strftime(requested_at, '%Y%m%d%H%M%S') || '-' || CAST(request_id AS VARCHAR) AS id
FROM event_requests
UNION ALL
SELECT 'txn', request_id, sha256(CAST(request_id AS VARCHAR)) FROM txn_requests
