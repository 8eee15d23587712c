SELECT c.*, fee_and_tax, shipping, ads, warehouse, subscription_fees, misc, unknown_bill, coalesce(cogs, 0) AS cogs
FROM monthly_close c JOIN sales_metrics USING (store, period) JOIN linked_fee_metrics USING (store, period)
JOIN bucket_totals USING (store, period)
LEFT JOIN (SELECT store, period, cogs FROM sku_true_profit WHERE kind = 'total') USING (store, period)
