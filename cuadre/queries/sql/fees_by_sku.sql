SELECT store, run_id, <<month: sold_at>> AS period, sku,
       <<money: -sum(amount) FILTER (category = 'commission')>> AS commission,
       <<money: -sum(amount) FILTER (category = 'commission_reversal')>> AS commission_reversal,
       <<money: -sum(amount) FILTER (category = 'shipping')>> AS shipping,
       <<money: -sum(amount) FILTER (category = 'shipping_reversal')>> AS shipping_reversal,
       <<money: -sum(amount) FILTER (category = 'return_fee')>> AS return_fee, <<money: -sum(amount)>> AS fee_total
FROM clean_charges JOIN listing_sku_map USING (store, run_id, listing_id)
WHERE doc = 'FAC' AND sold_at IS NOT NULL AND status IS DISTINCT FROM 'Anulado en nota de crédito'
  AND category IN ('commission', 'commission_reversal', 'shipping', 'shipping_reversal', 'return_fee')
GROUP BY ALL
