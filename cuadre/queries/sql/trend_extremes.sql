SELECT store, period, first(sale_month ORDER BY gmv DESC, sale_month) AS peak_month, max(gmv) AS peak_gmv,
       if(peak_gmv > 0, <<ratio: max(gmv) FILTER (sale_month = period) - peak_gmv ; peak_gmv>>, NULL)
           AS change_from_peak,
       min(commission_rate) FILTER (gmv <> 0) AS commission_low,
       max(commission_rate) FILTER (gmv <> 0) AS commission_high,
       min(shipping_rate) FILTER (gmv <> 0) AS shipping_low, max(shipping_rate) FILTER (gmv <> 0) AS shipping_high,
       min(tax_rate) FILTER (gmv <> 0 AND measured) AS tax_low,
       max(tax_rate) FILTER (gmv <> 0 AND measured) AS tax_high,
       first(sale_month ORDER BY refund_rate DESC, sale_month) FILTER (gmv <> 0) AS worst_refund_month,
       max(refund_rate) FILTER (gmv <> 0) AS worst_refund_rate
FROM monthly_trend WHERE NOT is_partial GROUP BY store, period HAVING count(*) >= 2 AND bool_or(sale_month = period)
