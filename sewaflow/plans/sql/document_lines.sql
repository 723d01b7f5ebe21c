-- Report text of confirmed invoices.
SELECT sheet_row AS row_id,
       coalesce(item_1, '') || ' ' || coalesce(bil_jam, '') || ' | ' || coalesce(nama_tempat, '') || ' | '
           || coalesce(strftime(@date(delivery_date), '%d-%b-%Y'), '') AS heading,
       'RM ' || CAST(@money(total) AS VARCHAR) AS total_text,
       'RM ' || CAST(@money(outstanding_payment) AS VARCHAR) AS balance_text
FROM invoice_list WHERE type_status = 'Invoice'
