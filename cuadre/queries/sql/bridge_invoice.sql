WITH payments AS (
    SELECT store, period, cycle_day, <<sum: paid>> AS whole, <<sum: applied>> AS applied,
           <<sum: credit_notes>> AS notes, bool_and(has_file) AS has_file, bool_and(complete) AS complete
    FROM bill_payments JOIN billing_cycles USING (store, period, bill_month) GROUP BY ALL),
charged AS (
    SELECT store, period, site, <<sum_if: amount ; sold_at IS NULL>> AS of_account,
           <<sum_if: -amount ; doc = 'NC'>> AS noted
    FROM select_run LEFT JOIN month_charges USING (store, period) GROUP BY ALL)
SELECT store, period, billed, deducted, invoiced, cancelled, payable, <<money: payable - of_account>> AS order_linked,
       if(cycle_day = 1, whole, applied) AS paid, if(cycle_day = 1, notes, noted) AS credit_notes,
       <<money: payable - paid>> AS difference,
       CASE WHEN NOT if(cycle_day = 1, has_file, complete) THEN 'skipped'
            WHEN abs(difference) <= <<limit: 0.01>> THEN 'passed' ELSE 'failed' END AS outcome
FROM channel_payable JOIN payments USING (store, period) JOIN charged USING (store, period)
