-- Prices from edits, else the first stored row of the document, else 0; tax carried over.
WITH stored AS (
    SELECT @strip(quotation_num) AS k,
           arg_min(struct_pack(h1 := @money(harga_1), h2 := @money(harga_2), h3 := @money(harga_3), tx := @money(tax)),
                   sheet_row) AS f
    FROM order_list WHERE @strip(quotation_num) IS NOT NULL GROUP BY 1
),
j AS (
    SELECT c.request_id, s.k IS NOT NULL AS matched,
           coalesce(c.harga_1, s.f.h1, 0) AS h1, coalesce(c.harga_2, s.f.h2, 0) AS h2,
           coalesce(c.harga_3, s.f.h3, 0) AS h3, CAST(coalesce(c.tax, s.f.tx, 0) AS DECIMAL(18,2)) AS tax
    FROM confirm_requests c LEFT JOIN stored s ON s.k = @strip(c.quotation_num)
)
SELECT request_id, matched, CAST(h1 + h2 + h3 AS DECIMAL(18,2)) AS subtotal, tax,
       CAST(h1 + h2 + h3 + tax AS DECIMAL(18,2)) AS total
FROM j
