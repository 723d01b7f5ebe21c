-- The order book after accepted confirmations.
WITH decisions AS @include(confirm_quotations),
ok AS (
    SELECT c.*, d.subtotal AS new_subtotal, d.tax AS new_tax, d.total AS new_total
    FROM decisions d JOIN confirm_requests c ON c.request_id = d.request_id
    WHERE d.accepted
),
firsts AS (
    SELECT @strip(quotation_num) AS k, min(sheet_row) AS first_row
    FROM order_list WHERE @strip(quotation_num) IS NOT NULL GROUP BY 1
),
upd AS (SELECT f.first_row, ok.* FROM ok JOIN firsts f ON f.k = @strip(ok.quotation_num))
SELECT o.sheet_row AS row_id, o.quotation_num,
       CASE WHEN u.first_row IS NOT NULL THEN 'Invoice' ELSE o.type_status END AS type_status,
       CASE WHEN u.first_row IS NOT NULL THEN strftime(u.requested_at, '%Y-%m-%d %H:%M:%S') ELSE o.doc_date END AS doc_date,
       CASE WHEN u.first_row IS NOT NULL THEN u.proof_url ELSE o.proof_attached END AS proof_attached,
       CASE WHEN u.first_row IS NOT NULL THEN coalesce(strftime(u.delivery_date, '%Y-%m-%d'), o.delivery_date)
            ELSE o.delivery_date END AS delivery_date,
       CASE WHEN u.first_row IS NOT NULL THEN coalesce(array_to_string(u.items, ', '), o.item_1) ELSE o.item_1 END AS item_1,
       CASE WHEN u.first_row IS NOT NULL THEN CAST(u.new_total AS VARCHAR) ELSE o.total END AS total,
       u.first_row IS NOT NULL AS updated
FROM order_list o LEFT JOIN upd u ON u.first_row = o.sheet_row
