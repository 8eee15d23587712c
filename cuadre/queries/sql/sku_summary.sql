WITH skus AS (
    SELECT v.store, v.run_id, period, v.sku, count(DISTINCT v.order_id) AS orders, <<whole: v.units>> AS units,
           <<sum: v.revenue>> AS revenue, <<sum: COLUMNS('^(ship_income|platform_fee|ship_cost|refund)$')>>,
           <<sum: v.total>> AS payout
    FROM validated_sales v JOIN allocate_packages USING (source_file, row_index) WHERE counted GROUP BY ALL)
SELECT store, run_id, period, sku, orders, units, revenue, <<divide: -revenue * 105 ; 1160>> AS tax, ship_income,
       fee_total, <<money: revenue + tax + ship_income + coalesce(fee_total, 0)>> AS settlement, platform_fee,
       ship_cost, refund, payout, <<divide: payout ; nullif(units, 0)>> AS unit_payout
FROM skus LEFT JOIN fees_by_sku USING (store, run_id, period, sku)
