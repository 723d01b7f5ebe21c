-- The invoice sheet typed: one row per sheet row.
SELECT sheet_row AS row_id, quotation_num, invoice_num, @ts("timestamp") AS "timestamp", type_status, salesperson,
       branch, nama_pelanggan, nama_tempat, @date(delivery_date) AS delivery_date, bil_jam, item_1, item_2, item_3,
       @money(harga_1) AS harga_1, @money(harga_2) AS harga_2, @money(harga_3) AS harga_3,
       @money(subtotal) AS subtotal, @money(tax) AS tax, @money(total) AS total, @ts(doc_date) AS doc_date,
       proof_attached, "Tick", no_tel, no_tin, link_location, wa_link, wa_cust, "TYPE",
       @money(outstanding_payment) AS outstanding_payment
FROM invoice_list
