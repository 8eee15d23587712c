WITH texts AS (
    SELECT source_file, row_index,
           <<text: COLUMNS('^(invoice_no|detail|status|sales_channel|(listing|charge|reverses|payment)_id|.*_key)$')>>
    FROM charge_rows),
ids AS (
    SELECT source_file, row_index,
           regexp_replace(COLUMNS('^((charge|reverses|payment)_id|.*_key)$'), '^0*(\d+)(\.0)?$', '\1')
    FROM texts)
SELECT source_file, row_index, store, run_id, doc, t.invoice_no, i.charge_id, i.reverses_id, i.sale_key, i.pack_key,
       i.payment_id, t.detail,
       if(t.detail IS NULL, NULL, coalesce((
           SELECT first(meaning ORDER BY length(term) DESC, term) FROM glossary
           WHERE kind = 'phrase'
             AND contains(<<squeeze: regexp_replace(lower(strip_accents(t.detail)), '[^ -~]', '', 'g')>>, term)
       ), 'other')) AS category,
       t.status, t.sales_channel, t.listing_id, charged_at, sold_at, <<month: charged_at>> AS charge_month, amount,
       sale_total
FROM charge_rows JOIN texts t USING (source_file, row_index) JOIN ids i USING (source_file, row_index)
