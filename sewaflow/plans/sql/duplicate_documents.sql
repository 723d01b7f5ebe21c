-- Stripped quotation numbers held by two or more order rows.
SELECT @strip(quotation_num) AS quotation_num, count(*) AS n, list(sheet_row ORDER BY sheet_row) AS row_ids
FROM order_list WHERE @strip(quotation_num) <> ''
GROUP BY 1 HAVING count(*) >= 2
