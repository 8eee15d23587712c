WITH counted AS (
    SELECT * FROM failed_checks WHERE check_key = 'store_usable'
    UNION ALL SELECT * FROM failed_checks ANTI JOIN unusable_closes USING (store, period)),
figures AS (
    SELECT store, period, 'bridge_a' AS check_key, payout AS one,
           gmv + ship_income - fee_and_tax - ship_cost - refund - coupon AS other, 0.05 AS tolerance
    FROM sales_metrics
    UNION ALL SELECT store, period, 'bridge_b', payable, paid, 0.01 FROM bridge_invoice
    UNION ALL SELECT store, period, 'cargos_full', reported, billed, 0.01 FROM warehouse_fee_totals
    UNION ALL SELECT store, period, 'bill_block_balance', unknown_bill, 0, 0.01 FROM bucket_totals
    UNION ALL BY NAME
    SELECT store, period, 'tax_rate' AS check_key, fee_and_tax AS one, commission AS other, gmv, 0.085 AS low,
           0.095 AS high
    FROM sales_metrics JOIN linked_fee_metrics USING (store, period)
    UNION ALL BY NAME
    SELECT store, period, 'no_withholding' AS check_key, t.withheld AS one, return_fee AS other, gmv, -0.005 AS low,
           0.005 AS high, feed_tax
    FROM bridge_tax t JOIN linked_fee_metrics USING (store, period)
    UNION ALL BY NAME (
        SELECT store, period, 'mp_settlement' AS check_key, sum(cash) AS one, sum(payout) AS other,
               count(*) FILTER (outcome = 'differ') AS items
        FROM cash_reconciliation WHERE outcome IN ('agree', 'differ') GROUP BY ALL
        UNION ALL SELECT store, period, 'cn_partial', <<sum_if: commission ; accepted>>, 0, count(*)
                  FROM partial_refund_audit GROUP BY ALL
        UNION ALL SELECT store, period, 'fee_catalog', sum(amount), 0, count(*)
                  FROM unknown_fees WHERE finding = 'unregistered' GROUP BY ALL
        UNION ALL SELECT store, period, 'cn_orphan', sum(amount), 0, count(*) FROM orphan_charges GROUP BY ALL
        UNION ALL SELECT store, period, 'cn_unreversed', sum(amount), 0, count(*)
                  FROM unreversed_cancellations GROUP BY ALL)
    UNION ALL BY NAME (
        SELECT store, period, 'store_usable' AS check_key, count(*) AS items FROM close_sales GROUP BY ALL
        UNION ALL SELECT store, period, 'ventas_incomplete', files FROM incomplete_closes
        UNION ALL SELECT store, r.period, 'sales_window', date_diff('day', <<first_day: r.period>>, window_start)
                  FROM select_run r JOIN run_manifest USING (store, run_id))
    UNION ALL BY NAME
    SELECT store, period, 'billing_present' AS check_key,
           (SELECT count(*) FROM month_charges m WHERE m.store = b.store AND m.period = b.period) AS items,
           coalesce(list(bill_month ORDER BY bill_month) FILTER (NOT present), []) AS missing_bills
    FROM billing_cycles b GROUP BY store, period)
SELECT store, period, site, check_key, severity, <<money: one>> AS amount, <<money: other>> AS compared,
       <<money: one - other>> AS difference, <<ratio: difference ; gmv>> AS rate,
       CAST(if(tolerance IS NULL, low, -<<limit: tolerance>>) AS DOUBLE) AS low_limit,
       CAST(if(tolerance IS NULL, high, <<limit: tolerance>>) AS DOUBLE) AS high_limit,
       feed_tax, items, missing_bills
FROM counted JOIN figures USING (store, period, check_key)
