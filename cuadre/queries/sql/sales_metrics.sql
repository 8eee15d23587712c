WITH shaped AS (SELECT *, count(DISTINCT sku) OVER (PARTITION BY store, period, order_id) AS skus FROM month_sales)
SELECT store, period, count(row_index) AS row_count, count(DISTINCT order_id) AS orders, <<whole: units>> AS units,
       <<sum: COLUMNS('^(gmv|ship_income|subsidy|fee_and_tax|ship_cost|refund|coupon|payout)$')>>,
       count(*) FILTER (abnormal) AS abnormal_rows, count(*) FILTER (blank_total) AS blank_total_rows,
       count(*) FILTER (package_flag = 'Sí') AS flagged_rows, count(*) FILTER (units > 1) AS multi_unit_rows,
       count(DISTINCT order_id) FILTER (skus > 1) AS multi_sku_orders
FROM select_run LEFT JOIN shaped USING (store, period)
LEFT JOIN (SELECT source_file, row_index, package_flag FROM order_rows) USING (source_file, row_index)
GROUP BY store, period
