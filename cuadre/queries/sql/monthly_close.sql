WITH adjusted AS (
    SELECT store, period, site, run_id, <<sum_if: commission ; accepted>> AS partial_adj
    FROM select_run LEFT JOIN partial_refund_audit USING (store, period) GROUP BY ALL)
SELECT store, period, site, run_id, orders, gmv, ship_income, coupon, refund, partial_adj, commission, ship_cost,
       return_fee, unknown_order, bill_fees,
       <<money: gmv + ship_income - coupon - refund + partial_adj - commission - ship_cost - return_fee - unknown_order
                - bill_fees>> AS contribution,
       withheld, payout, payable, paid, files IS NOT NULL AS incomplete
FROM adjusted JOIN sales_metrics USING (store, period) JOIN linked_fee_metrics USING (store, period)
JOIN bucket_totals USING (store, period) JOIN bridge_invoice USING (store, period)
LEFT JOIN incomplete_closes USING (store, period) ANTI JOIN unusable_closes USING (store, period)
