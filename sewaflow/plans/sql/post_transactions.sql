-- Decisions on posting requests.
WITH ev AS (
    SELECT * FROM (
        SELECT event_id, event_name, status, @pdate(start_date) AS s, @pdate(end_date) AS e,
               CASE WHEN account_types IS NULL OR @strip(account_types) = '' THEN []::VARCHAR[]
                    ELSE list_filter(list_transform(string_split(account_types, ','), lambda t: @strip(t)),
                                     lambda t: t <> '') END AS accounts,
               row_number() OVER (PARTITION BY event_id ORDER BY sheet_row) AS rn
        FROM event_list
    ) WHERE rn = 1
),
j AS (
    SELECT t.*, ev.event_id AS ev_id, ev.status, ev.s, ev.e, ev.accounts, ev.event_name,
           coalesce(t."date", CASE WHEN CAST(t.requested_at AS DATE) BETWEEN ev.s AND ev.e
                                   THEN CAST(t.requested_at AS DATE) ELSE ev.s END) AS d
    FROM txn_requests t LEFT JOIN ev ON ev.event_id = t.event_id
),
r AS (
    SELECT *, CASE
        WHEN ev_id IS NULL OR status IS DISTINCT FROM 'active' THEN 'no_event'
        WHEN NOT coalesce(d BETWEEN s AND e, false) THEN 'bad_date'
        WHEN "type" IS NULL OR "type" NOT IN ('IN', 'OUT') THEN 'bad_type'
        WHEN NOT coalesce(CASE WHEN "type" = 'IN' THEN item IN ('Sales', 'Petty Cash', 'Others')
                               ELSE item IN ('Expenses Event', 'Petty Cash', 'Others') END, false) THEN 'bad_item'
        WHEN NOT coalesce(CASE WHEN "type" = 'IN' THEN category IN ('Sales Event', 'Petty Cash')
                               ELSE category IN ('Petrol/Diesel', 'Land Rental', 'Utilities',
                                                 'Purchase - tools/equipment', 'Accommodation', 'Others') END, false)
            THEN 'bad_category'
        WHEN NOT coalesce(list_contains(accounts, for_account), false) THEN 'bad_account'
        WHEN amount IS NULL OR amount < 0 THEN 'bad_amount'
    END AS reason
    FROM j
)
SELECT request_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN sha256(CAST(request_id AS VARCHAR)) END AS txn_id,
       CASE WHEN reason IS NULL THEN d END AS "date",
       CASE WHEN reason IS NULL THEN CAST(CASE WHEN "type" = 'OUT' THEN -amount ELSE amount END AS DECIMAL(18,2)) END
           AS total,
       CASE WHEN reason IS NULL THEN event_name END AS account_name
FROM r
