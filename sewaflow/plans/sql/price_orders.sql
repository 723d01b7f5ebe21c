-- Subtotal, 8% tax rounded half-to-even to cents when taxed, total.
WITH p AS (
    SELECT request_id, tax_on,
           CAST(coalesce(harga_2, CASE drop_point WHEN 'Kelantan' THEN 50 WHEN 'Nilai' THEN 80 WHEN 'Kulai' THEN 50
                WHEN 'Johor' THEN 100 ELSE 0 END) AS DECIMAL(18,2)) AS h2,
           coalesce(harga_1, 0) AS h1, coalesce(harga_3, 0) AS h3
    FROM quote_requests
),
s AS (SELECT request_id, tax_on, h2, CAST(h1 + h2 + h3 AS DECIMAL(18,2)) AS subtotal FROM p),
t AS (
    SELECT request_id, h2, subtotal,
           CAST(CASE WHEN coalesce(tax_on, true) THEN round_even(subtotal * 0.08, 2) ELSE 0 END AS DECIMAL(18,2)) AS tax
    FROM s
)
SELECT request_id, h2 AS harga_2, subtotal, tax, CAST(subtotal + tax AS DECIMAL(18,2)) AS total FROM t
