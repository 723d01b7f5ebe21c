-- One report line per distinct posting.
SELECT sheet_row AS row_id,
       CASE WHEN "type" = 'IN' THEN 'IN' ELSE 'OUT' END || ' RM '
           || CASE WHEN @money(amount) IS NULL THEN 'n/a' ELSE format('{:,.2f}', @money(amount)) END
           || ' | ' || coalesce(for_account, '') || ' | ' || coalesce(@strip("date"), '') || ' - '
           || coalesce(account_name, '') AS line
FROM (SELECT DISTINCT * FROM event_txns)
