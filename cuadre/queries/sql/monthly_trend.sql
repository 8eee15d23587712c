WITH sums AS (
    SELECT store, period, <<month: sold_at>> AS sale_month, count(*) AS row_count, <<whole: units>> AS units,
           <<sum: COLUMNS('^(coupon|payout|ship_cost|refund)$')>>, count(*) FILTER (abnormal) AS abnormal_rows
    FROM close_sales GROUP BY ALL)
SELECT store, period, sale_month, row_count, units, gmv, coupon, payout, <<ratio: gmv ; row_count>> AS gmv_per_row,
       <<ratio: commission ; gmv>> AS commission_rate, <<ratio: tax ; gmv>> AS tax_rate,
       <<ratio: ship_cost ; gmv>> AS shipping_rate, <<ratio: refund ; gmv>> AS refund_rate,
       <<ratio: payout ; gmv>> AS payout_rate, abnormal_rows / row_count AS after_sales_rate, measured,
       sale_month <> period AND sale_month IN (min(sale_month) OVER country, max(sale_month) OVER country) AS is_partial
FROM monthly_commission JOIN sums USING (store, period, sale_month) JOIN select_run USING (store, period)
WINDOW country AS (PARTITION BY site, period)
