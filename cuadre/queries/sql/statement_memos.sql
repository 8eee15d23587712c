SELECT site, period, store, <<sum: c.withheld>> AS withheld, <<ratio: sum(c.withheld) ; sum(c.gmv)>> AS withheld_rate,
       <<sum: f.vat_in_gmv>> AS vat_in_gmv, <<sum: c.gmv - f.vat_in_gmv>> AS gmv_before_vat,
       <<sum: c.payout>> AS payout,
       <<sum: amount>> AS residual
FROM monthly_close c JOIN linked_fee_metrics f USING (store, period) JOIN payout_bridges USING (store, period)
WHERE line = 'residual' GROUP BY site, period, ROLLUP (store)
