-- Order-book documents that the invoice sheet lacks, with their new rows there.
WITH lost AS (
    SELECT * FROM order_list o
    WHERE @strip(quotation_num) <> ''
      AND NOT EXISTS (SELECT 1 FROM invoice_list i WHERE @strip(i.quotation_num) = @strip(o.quotation_num))
      AND NOT EXISTS (
          SELECT 1 FROM invoice_list i
          WHERE @strip(i.invoice_num) = @strip(o.invoice_num) AND regexp_full_match(@strip(o.invoice_num), 'R-[0-9]{7,}')
      )
)
SELECT sheet_row AS row_id,
       (SELECT coalesce(max(sheet_row), 0) FROM invoice_list) + row_number() OVER (ORDER BY sheet_row) AS new_row_id,
       quotation_num, type_status, total
FROM lost
