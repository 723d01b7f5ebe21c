-- Default delivery fee by exact drop point and the charged fee.
SELECT request_id,
       CAST(CASE drop_point WHEN 'Kelantan' THEN 50 WHEN 'Nilai' THEN 80 WHEN 'Kulai' THEN 50 WHEN 'Johor' THEN 100
            ELSE 0 END AS DECIMAL(18,2)) AS fee,
       CAST(coalesce(harga_2, CASE drop_point WHEN 'Kelantan' THEN 50 WHEN 'Nilai' THEN 80 WHEN 'Kulai' THEN 50
            WHEN 'Johor' THEN 100 ELSE 0 END) AS DECIMAL(18,2)) AS harga_2
FROM quote_requests
