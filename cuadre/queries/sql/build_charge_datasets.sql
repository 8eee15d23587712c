SELECT source_file, row_index, doc, store, run_id, charge_id, charged_at, charge_month, detail, category, status,
       sale_key, payment_id, listing_id, amount
FROM clean_charges JOIN (SELECT source_file, row_index, source_modified_at FROM charge_rows)
    USING (source_file, row_index)
WHERE doc IN ('FAC', 'NC')
QUALIFY row_number() OVER (PARTITION BY doc, store, charge_id
                           ORDER BY source_modified_at DESC, source_file DESC, row_index DESC) = 1
