-- Business date of posting requests, filled when missing.
WITH ev AS (
    SELECT * FROM (
        SELECT event_id, event_name, status, @pdate(start_date) AS s, @pdate(end_date) AS e,
               CASE WHEN account_types IS NULL OR @strip(account_types) = '' THEN []::VARCHAR[]
                    ELSE list_filter(list_transform(string_split(account_types, ','), lambda t: @strip(t)),
                                     lambda t: t <> '') END AS accounts,
               row_number() OVER (PARTITION BY event_id ORDER BY sheet_row) AS rn
        FROM event_list
    ) WHERE rn = 1
)
SELECT t.request_id,
       coalesce(t."date", CASE WHEN CAST(t.requested_at AS DATE) BETWEEN ev.s AND ev.e THEN CAST(t.requested_at AS DATE)
                               ELSE ev.s END) AS "date",
       t."date" IS NULL AS defaulted
FROM txn_requests t LEFT JOIN ev ON ev.event_id = t.event_id
