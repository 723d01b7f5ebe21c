-- Money text with junk as zero and as NULL.
SELECT sheet_row AS row_id, total AS total_raw,
       coalesce(@money(total), 0)::DECIMAL(18,2) AS total_zero, @money(total) AS total_null,
       coalesce(@money(outstanding_payment), 0)::DECIMAL(18,2) AS outstanding_zero,
       @money(outstanding_payment) AS outstanding_null
FROM invoice_list
