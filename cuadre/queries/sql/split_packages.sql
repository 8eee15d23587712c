WITH gains AS (
    SELECT sale_no, [sum(share[1]), sum(share[2]), sum(share[3]), sum(share[4]), sum(share[5]), sum(share[6])] AS gain,
           sum(fee) AS fee
    FROM package_claims GROUP BY ALL)
SELECT store, period, source_file, row_index, order_id, sku, units, <<money: gmv + coalesce(gain[1], 0)>> AS gmv,
       <<money: fee_and_tax + coalesce(gain[2], 0)>> AS fee_and_tax,
       <<money: ship_income + coalesce(gain[3], 0)>> AS ship_income,
       <<money: ship_cost + coalesce(gain[4], 0)>> AS ship_cost,
       <<money: refund + coalesce(gain[5], 0)>> AS refund, <<money: coupon + coalesce(gain[6], 0)>> AS coupon,
       commission + coalesce(fee, 0) AS commission
FROM month_sales
JOIN (SELECT store, period, source_file, row_index, commission FROM split_commission)
    USING (store, period, source_file, row_index)
LEFT JOIN gains USING (sale_no) WHERE sale_no NOT IN (SELECT parent FROM package_claims)
