WITH figures(store, period, place, code, figure) AS (
    SELECT store, period, 1, 'incomplete_export', files::DOUBLE FROM incomplete_closes
    UNION ALL SELECT store, period, 2, 'costs_needed', count(DISTINCT sku)
              FROM month_sales ANTI JOIN (SELECT * FROM unit_costs WHERE unit_cost IS NOT NULL) USING (store, sku)
              GROUP BY ALL
    UNION ALL SELECT store, period, 3, 'unknown_fees', count(*) FROM unknown_fees WHERE finding = 'unregistered'
              GROUP BY ALL
    UNION ALL SELECT store, period, 4, 'no_cash_feed', 1 FROM select_run ANTI JOIN settlement_stats
              USING (store, period)
    UNION ALL SELECT store, period, 5, 'ads_high', <<ratio: ads ; gmv>>
              FROM bucket_totals JOIN sales_metrics USING (store, period)
    UNION ALL SELECT store, period, 6, 'cash_differences', count(*)
              FROM cash_reconciliation WHERE outcome = 'differ' GROUP BY ALL
    UNION ALL SELECT store, period, 7, 'pickup_share', share
              FROM inspection_summary WHERE grouped_by = 'result' AND label = 'Para retirar'
    UNION ALL SELECT store, period, 8, 'penalties', penalty FROM bucket_totals
    UNION ALL SELECT store, period, 9, 'coupons', sum(row_count) FROM coupon_denominations GROUP BY ALL
    UNION ALL SELECT store, period, 10, 'no_warehouse_report', missing_bills
              FROM warehouse_fee_totals JOIN select_run USING (store, period) WHERE site <> 'pe'
    UNION ALL SELECT store, period, 11, 'wrong_level', count(*) FROM unknown_fees WHERE finding <> 'unregistered'
              GROUP BY ALL
    UNION ALL SELECT c.store, period, 12, 'receipts_only',
                     (bool_or(invoice_no LIKE 'B%') AND NOT bool_or(invoice_no LIKE 'F%'))::INT
              FROM month_charges c JOIN select_run USING (store, period) JOIN charge_rows USING (source_file, row_index)
              WHERE site = 'pe' GROUP BY ALL
    UNION ALL SELECT store, period, 13, 'payments_incomplete', count(*)
              FROM bill_payments JOIN billing_cycles USING (store, period, bill_month)
              WHERE cycle_day <> 1 AND NOT complete GROUP BY ALL
    UNION ALL SELECT store, period, 14, 'storage_gap', abs(difference) FROM storage_accrual_compare
    UNION ALL SELECT store, period, 15, 'partial_months', count(*) FROM monthly_trend WHERE is_partial GROUP BY ALL)
SELECT store, period, code, CASE WHEN place <= 5 THEN 'high' WHEN place <= 13 THEN 'medium' ELSE 'low' END AS priority,
       (row_number() OVER (PARTITION BY store, period ORDER BY place))::INT AS list_rank, figure
FROM figures JOIN select_run USING (store, period)
WHERE figure > CASE code WHEN 'ads_high' THEN 0.04 WHEN 'pickup_share' THEN 0.3 WHEN 'storage_gap' THEN <<limit: 0.01>>
                    ELSE 0 END
