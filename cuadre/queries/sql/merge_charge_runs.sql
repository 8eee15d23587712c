WITH batched AS (
    SELECT doc, store, charge_id, status, amount, <<month: source_modified_at>> AS batch_month
    FROM clean_charges JOIN (SELECT source_file, row_index, source_modified_at FROM charge_rows)
        USING (source_file, row_index)
    WHERE doc IN ('FAC', 'NC')
    QUALIFY row_number() OVER (PARTITION BY doc, store, charge_id, batch_month
                               ORDER BY source_modified_at DESC, source_file DESC, row_index DESC) = 1),
paired AS (
    SELECT *, {'status': status, 'amount': amount} AS fresh,
           lag(fresh) OVER (PARTITION BY doc, store, charge_id ORDER BY batch_month) AS held
    FROM batched)
SELECT if(doc = 'FAC', 'invoice', 'credit_note') AS dataset, batch_month, store,
       count(*) FILTER (held IS NULL) AS inserted,
       count(*) FILTER (held IS NOT NULL AND held IS DISTINCT FROM fresh) AS changed,
       count(*) FILTER (held IS NOT DISTINCT FROM fresh) AS unchanged,
       <<sum: coalesce(amount, 0) - coalesce(held.amount, 0)>> AS amount_change
FROM paired GROUP BY ALL
