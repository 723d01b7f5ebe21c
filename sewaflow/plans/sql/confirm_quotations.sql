-- Decisions and prices of quotation confirmations.
WITH stock AS (
    SELECT sheet_row AS row_id, @strip(branch) AS branch, upper(@strip(product_name)) AS product_name
    FROM stock_list
    WHERE lower(@strip(active)) IN ('true', '1', 'yes') AND @strip(branch) <> '' AND @strip(product_name) <> ''
),
stored AS (
    SELECT @strip(quotation_num) AS k,
           arg_min(struct_pack(rw := sheet_row, st := type_status, sp := salesperson, ex := @date(expiry_date),
                               br := @strip(branch), it := item_1, h1 := @money(harga_1), h2 := @money(harga_2),
                               h3 := @money(harga_3), tx := @money(tax)), sheet_row) AS f
    FROM order_list WHERE @strip(quotation_num) IS NOT NULL GROUP BY 1
),
inv AS (SELECT DISTINCT @strip(quotation_num) AS k FROM invoice_list WHERE @strip(quotation_num) IS NOT NULL),
j AS (
    SELECT c.*, s.k AS sk, s.f, i.k AS ik,
           CASE WHEN EXISTS (SELECT 1 FROM stock WHERE branch = coalesce(@strip(c.branch), s.f.br)) THEN coalesce(@strip(c.branch), s.f.br)
                ELSE (SELECT min(branch) FROM stock) END AS rb,
           CASE WHEN c.items IS NOT NULL THEN list_transform(c.items, lambda t: @strip(t))
                WHEN s.f.it IS NULL OR @strip(s.f.it) = '' THEN []::VARCHAR[]
                ELSE list_transform(string_split(s.f.it, ','), lambda t: @strip(t)) END AS its
    FROM confirm_requests c
    LEFT JOIN stored s ON s.k = @strip(c.quotation_num)
    LEFT JOIN inv i ON i.k = @strip(c.quotation_num)
),
li AS (SELECT request_id, rb, unnest(its) AS t FROM j),
listed AS (
    SELECT li.request_id,
           bool_and(EXISTS (SELECT 1 FROM stock s WHERE s.branch = li.rb AND s.product_name = upper(li.t))) AS all_listed
    FROM li GROUP BY 1
),
checked AS (
    SELECT j.*, CASE
        WHEN sk IS NULL OR ik IS NULL THEN 'unknown'
        WHEN f.st IS DISTINCT FROM 'Quotation' THEN 'not_quotation'
        WHEN f.sp IS DISTINCT FROM salesperson THEN 'not_owner'
        WHEN coalesce(requested_at > CAST(f.ex AS TIMESTAMP), false) THEN 'expired'
        WHEN NOT coalesce(regexp_matches(proof_url, '(?i)\.(png|jpg|jpeg)$'), false) THEN 'no_proof'
        WHEN link_location IS NULL OR @strip(link_location) = '' THEN 'no_location'
        WHEN NOT coalesce(l.all_listed, true) THEN 'not_in_catalog'
    END AS r0
    FROM j LEFT JOIN listed l ON l.request_id = j.request_id
),
ranked AS (
    SELECT *, CASE WHEN r0 IS NULL AND row_number() OVER (PARTITION BY r0 IS NULL, @strip(quotation_num)
                                                          ORDER BY requested_at, request_id) > 1
                   THEN 'duplicate' ELSE r0 END AS reason
    FROM checked
),
priced AS (
    SELECT *, coalesce(harga_1, f.h1, 0) + coalesce(harga_2, f.h2, 0) + coalesce(harga_3, f.h3, 0) AS sub,
           coalesce(tax, f.tx, 0) AS tx
    FROM ranked
)
SELECT request_id, reason IS NULL AS accepted, reason, quotation_num,
       CASE WHEN reason IS NULL THEN CAST(sub AS DECIMAL(18,2)) END AS subtotal,
       CASE WHEN reason IS NULL THEN CAST(tx AS DECIMAL(18,2)) END AS tax,
       CASE WHEN reason IS NULL THEN CAST(sub + tx AS DECIMAL(18,2)) END AS total
FROM priced
