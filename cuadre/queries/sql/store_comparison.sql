WITH rated AS (
    SELECT site, period, store, gmv, withheld, <<ratio: fee_and_tax + ship_cost ; gmv>> AS rate
    FROM select_run JOIN sales_metrics USING (store, period) JOIN linked_fee_metrics USING (store, period)
    ANTI JOIN unusable_closes USING (store, period))
SELECT site, period, count(*) AS stores, <<sum: gmv>> AS gmv, first(store ORDER BY r.gmv DESC, store) AS largest_store,
       first(store ORDER BY rate DESC, store) AS highest_store, max(rate) AS highest_rate,
       first(store ORDER BY rate, store) AS lowest_store, min(rate) AS lowest_rate,
       round(highest_rate - lowest_rate, 12) > 0.02 AS notable, <<ratio: sum(withheld) ; sum(r.gmv)>> AS tax_rate
FROM rated r GROUP BY site, period
