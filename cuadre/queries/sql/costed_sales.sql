SELECT s.*, coalesce(o.kind, 'normal') AS fate,
       if(fate IN ('normal', 'other'), units * coalesce(unit_cost, 0), 0) AS cogs,
       gmv + ship_income - fee_and_tax - ship_cost - refund - coupon - cogs AS profit
FROM split_exchanges s LEFT JOIN abnormal_outcomes o USING (store, period, source_file, row_index)
LEFT JOIN (SELECT DISTINCT * FROM unit_costs) USING (store, sku)
