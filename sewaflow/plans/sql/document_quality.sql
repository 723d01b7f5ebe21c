-- Order-book documents that break a rule of the quotation form.
WITH cells AS (
    SELECT sheet_row, quotation_num, delivery_date, item_1,
           list_transform([harga_1, harga_2, harga_3, subtotal, tax, total], lambda c: coalesce(@strip(c), '')) AS a
    FROM order_list
),
amounts AS (
    SELECT *, len(list_filter(a, lambda c: c <> '' AND NOT regexp_full_match(c, '-?[0-9]+(\.[0-9]+)?'))) > 0 AS junk,
           list_transform(a, lambda c: CASE WHEN c = '' THEN 0 ELSE TRY_CAST(c AS DECIMAL(30,6)) END) AS v
    FROM cells
),
checked AS (
    SELECT sheet_row AS row_id, quotation_num, list_filter([
        CASE WHEN NOT coalesce(regexp_full_match(@strip(quotation_num), 'Q-[0-9]{7,}'), false) THEN 'bad_number' END,
        CASE WHEN @date(delivery_date) IS NULL THEN 'no_delivery_date' END,
        CASE WHEN coalesce(@strip(item_1), '') = '' THEN 'no_items' END,
        CASE WHEN junk THEN 'bad_amount' END,
        CASE WHEN NOT junk AND v[4] <> v[1] + v[2] + v[3] THEN 'bad_subtotal' END,
        CASE WHEN NOT junk AND v[6] <> v[4] + v[5] THEN 'bad_total' END
    ], lambda p: p IS NOT NULL) AS problems
    FROM amounts
)
SELECT row_id, quotation_num, problems FROM checked WHERE len(problems) > 0
