WITH received AS (
    SELECT sale_no, count(DISTINCT payment_id) AS payments, <<money: sum(net)>> AS cash
    FROM (SELECT DISTINCT sale_no, store, run_id, payment_id FROM owned_charges)
    LEFT JOIN (SELECT * FROM cash_movements WHERE feed = 'settlement') USING (store, run_id, payment_id) GROUP BY ALL)
SELECT store, period, source_file, row_index, order_id, coalesce(payments, 0) AS payments, payout, cash,
       <<money: cash - payout>> AS difference,
       CASE WHEN coalesce(payments, 0) = 0 THEN 'unlinked'
            WHEN lower(<<trim: package_flag>>) IN ('sí', 'si') AND greatest(abs(payout), abs(gmv)) <= <<limit: 0.05>>
                THEN 'skipped'
            WHEN cash IS NULL THEN 'no_cash' WHEN abs(difference) <= <<limit: 0.05>> THEN 'agree'
            ELSE 'differ' END AS outcome,
       outcome = 'differ' AND site <> 'mx' AND ship_income > <<limit: 0.05>>
           AND abs(payout - cash - ship_income) <= <<limit: 0.05>> AS shipping_explained
FROM month_sales JOIN (SELECT source_file, row_index, package_flag FROM order_rows) USING (source_file, row_index)
LEFT JOIN received USING (sale_no)
