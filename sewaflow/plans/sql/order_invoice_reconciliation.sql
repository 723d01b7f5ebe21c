-- Per stripped document number: counts in both tables and agreement of their first rows.
WITH o AS (
    SELECT @strip(quotation_num) AS k, count(*) AS n,
           arg_min(struct_pack(s := type_status, t := @money(total), d := @date(delivery_date)), sheet_row) AS f
    FROM order_list WHERE @strip(quotation_num) <> '' GROUP BY 1
),
i AS (
    SELECT @strip(quotation_num) AS k, count(*) AS n,
           arg_min(struct_pack(s := type_status, t := @money(total), d := @date(delivery_date)), sheet_row) AS f
    FROM invoice_list WHERE @strip(quotation_num) <> '' GROUP BY 1
)
SELECT coalesce(o.k, i.k) AS quotation_num, coalesce(o.n, 0) AS n_orders, coalesce(i.n, 0) AS n_invoices,
       CASE WHEN o.k IS NOT NULL AND i.k IS NOT NULL THEN o.f.s IS NOT DISTINCT FROM i.f.s END AS status_match,
       CASE WHEN o.k IS NOT NULL AND i.k IS NOT NULL THEN o.f.t IS NOT DISTINCT FROM i.f.t END AS total_match,
       CASE WHEN o.k IS NOT NULL AND i.k IS NOT NULL THEN o.f.d IS NOT DISTINCT FROM i.f.d END AS delivery_match
FROM o FULL JOIN i ON o.k = i.k
