WITH found AS (
    SELECT c.store, c.period, run_id, site, c.source_file, c.row_index, order_key, payment_id, amount AS commission,
           (SELECT <<sum: -r.amount>> FROM charge_ledger r
            WHERE r.store = c.store AND r.period = c.period AND r.reverses_id = c.charge_id) AS reversed,
           <<sum: COLUMNS('^(gmv|fee_and_tax|refund|payout)$')>>
    FROM keyed_charges c JOIN month_sales s
      ON s.store = c.store AND s.period = c.period AND order_key IN (order_id, pack_id)
    WHERE doc <> 'NC' AND detail = 'Cargo por venta' AND c.status ILIKE '%parcial%' AND amount > 0
    GROUP BY c.store, c.period, run_id, site, c.source_file, c.row_index, order_key, payment_id, amount, charge_id)
SELECT store, period, source_file, row_index, order_key, commission, reversed, refund,
       <<divide: reversed * (gmv - fee_and_tax) + commission * commission ; commission>> AS expected_refund, payout,
       cash,
       coalesce(abs(cash - payout - commission) <= <<limit: 0.05>>, false) AS by_cash,
       by_cash OR abs(refund - expected_refund) <= <<limit: 0.05>> AS accepted
FROM found LEFT JOIN cash_by_payment USING (store, run_id, payment_id)
