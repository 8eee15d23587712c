SELECT store, period, <<sum_if: amount ; bucket = 'commission' AND NOT is_reversal>> AS commission,
       <<sum_if: amount ; bucket = 'commission' AND is_reversal>> AS commission_reversed,
       <<sum_if: amount ; bucket = 'shipping' AND NOT is_reversal>> AS shipping,
       <<sum_if: amount ; bucket = 'shipping' AND is_reversal>> AS shipping_reversed,
       <<sum_if: amount ; bucket = 'returns'>> AS return_fee, <<money: fee_and_tax - commission>> AS withheld,
       <<ratio: withheld ; gmv>> AS withheld_rate, <<divide: gmv * vat ; 100 + vat>> AS vat_in_gmv
FROM select_run JOIN (VALUES ('mx', 16), ('cl', 19), ('pe', 18)) AS rates(site, vat) USING (site)
JOIN sales_metrics USING (store, period) LEFT JOIN linked_charges USING (store, period)
GROUP BY store, period, gmv, fee_and_tax, vat
