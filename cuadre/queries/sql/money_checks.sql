WITH tests AS (
    SELECT store, period, 'bridge_a' AS check_key,
           abs(payout - (gmv + ship_income - fee_and_tax - ship_cost - refund - coupon)) <= <<limit: 0.05>> AS passes
    FROM select_run JOIN sales_metrics USING (store, period)
    UNION ALL SELECT store, period, 'bridge_b', nullif(outcome, 'skipped') = 'passed' FROM bridge_invoice
    UNION ALL SELECT store, period, 'cargos_full', nullif(outcome, 'skipped') = 'passed' FROM warehouse_fee_totals
    UNION ALL SELECT store, period, 'fee_catalog', count(*) FILTER (finding = 'unregistered') = 0
              FROM select_run LEFT JOIN unknown_fees USING (store, period) GROUP BY ALL
    UNION ALL SELECT store, period, 'tax_rate', share_of_gross BETWEEN 0.085 AND 0.095 FROM bridge_tax WHERE site = 'mx'
    UNION ALL SELECT store, period, 'no_withholding',
                     (gmv = 0 OR abs(remainder) <= 0.005 * abs(gmv))
                         AND (feed_tax IS NULL OR abs(feed_tax) <= <<limit: 0.01>>)
              FROM bridge_tax WHERE site <> 'mx'
    UNION ALL SELECT store, period, 'cn_orphan', count(amount) = 0
              FROM select_run LEFT JOIN orphan_charges USING (store, period) GROUP BY ALL
    UNION ALL SELECT store, period, 'cn_unreversed', count(amount) = 0
              FROM select_run LEFT JOIN unreversed_cancellations USING (store, period) GROUP BY ALL
    UNION ALL SELECT store, period, 'bill_block_balance', abs(unknown_bill) <= <<limit: 0.01>>
              FROM select_run JOIN bucket_totals USING (store, period)
    UNION ALL SELECT store, period, 'mp_settlement', bool_and(outcome = 'agree') FILTER (outcome IN ('agree', 'differ'))
              FROM select_run LEFT JOIN cash_reconciliation USING (store, period) GROUP BY ALL
    UNION ALL SELECT store, period, 'cn_partial', count(commission) = 0
              FROM select_run LEFT JOIN partial_refund_audit USING (store, period) GROUP BY ALL)
SELECT store, period, site, check_key,
       if(check_key IN ('bill_block_balance', 'mp_settlement', 'cn_partial'), 'warn', 'error') AS severity,
       CASE WHEN passes THEN 'passed' WHEN NOT passes THEN 'failed' ELSE 'skipped' END AS outcome
FROM tests JOIN select_run USING (store, period)
