WITH dated AS (
    SELECT store, period, s.payout,
           (SELECT <<month: min(charged_at)>> FROM owned_charges c WHERE c.sale_no = s.sale_no AND NOT is_reversal)
               AS charge_month,
           (SELECT <<month: min(moved_at)>> FROM owned_charges c JOIN cash_movements USING (store, run_id, payment_id)
            WHERE c.sale_no = s.sale_no AND movement_type = 'SETTLEMENT') AS cash_month
    FROM month_sales s JOIN cash_reconciliation USING (store, period, source_file, row_index)
    WHERE outcome <> 'skipped')
SELECT store, period, charge_month, cash_month, count(*) AS row_count, <<sum: payout>> AS payout,
       <<ratio: sum(d.payout) ; sum(sum(d.payout)) OVER (PARTITION BY store, period)>> AS payout_share
FROM dated d GROUP BY store, period, charge_month, cash_month
