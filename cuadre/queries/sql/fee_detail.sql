WITH scoped AS (
    SELECT 'fee' AS scope, * FROM month_charges
    UNION ALL SELECT 'channel', * REPLACE (NULL AS detail) FROM month_charges
    UNION ALL SELECT 'store', * REPLACE (NULL AS detail, NULL AS channel) FROM month_charges)
SELECT store, period, scope, channel, detail, count(*) AS charges, <<sum: amount>> AS amount,
       <<sum_if: amount ; is_reversal AND doc = 'FAC'>> AS invoice_reversals,
       <<sum_if: amount ; is_reversal AND doc = 'NC'>> AS note_reversals, <<ratio: sum(amount) ; gmv>> AS gmv_share
FROM scoped JOIN sales_metrics USING (store, period) GROUP BY store, period, scope, channel, detail, gmv
