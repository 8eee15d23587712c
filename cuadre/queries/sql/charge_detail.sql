WITH lines AS (
    SELECT c.*, sku, status IS NOT DISTINCT FROM 'Anulado en nota de crédito' AS voided,
           nullif(ltrim(regexp_replace(regexp_extract(sale_key, '^\d+$'), '^2000', ''), '0'), '') AS short_sale,
           nullif(ltrim(regexp_replace(regexp_extract(pack_key, '^\d+$'), '^2000', ''), '0'), '') AS short_pack
    FROM clean_charges c SEMI JOIN allocate_packages USING (store, run_id)
    LEFT JOIN listing_sku_map USING (store, run_id, listing_id) WHERE doc = 'FAC')
SELECT source_file, row_index, store, run_id, charge_month, category,
       CASE WHEN category IN ('commission', 'commission_reversal') THEN 'YJ'
            WHEN category IN ('shipping', 'shipping_reversal', 'return_fee') THEN 'YF'
            WHEN category IN ('storage', 'pickup', 'stock_withdrawal') THEN 'CC'
            WHEN category = 'advertising' THEN 'GG'
            WHEN category IN ('maintenance', 'maintenance_reversal') THEN 'Y' END AS code,
       sku, short_sale, short_pack,
       if(short_sale IS NULL, NULL,
          row_number() OVER (PARTITION BY store, run_id, short_sale ORDER BY source_file, row_index)) AS charge_seq,
       amount, <<divide: sale_total * 105 ; 1160>> AS tax, voided AND sku IS NOT NULL AS deductible,
       if(voided, charge_month, NULL) AS deduction_month
FROM lines
