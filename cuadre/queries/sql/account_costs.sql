SELECT store, run_id, charge_month, <<money: -sum(amount) FILTER (category = 'advertising')>> AS advertising,
       <<money: -sum(amount) FILTER (category IN ('storage', 'pickup'))>> AS storage
FROM clean_charges
WHERE doc = 'FAC' AND listing_id IS NULL AND charge_month IS NOT NULL
  AND status IS DISTINCT FROM 'Anulado en nota de crédito'
GROUP BY ALL
