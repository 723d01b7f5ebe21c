-- Login attempts labelled against active users.
WITH u AS (
    SELECT username, password_hash, arg_min(role, sheet_row) AS role, min(sheet_row) AS matched_row
    FROM user_list WHERE status = 'active' GROUP BY 1, 2
)
SELECT a.request_id, a.requested_at, a.username, u.matched_row IS NOT NULL AS accepted,
       coalesce(u.role = 'admin', false) AS is_admin, u.matched_row
FROM login_attempts a LEFT JOIN u ON u.username = a.username AND u.password_hash = a.password_hash
