WITH months AS (
    SELECT v.store, v.run_id, period, count(DISTINCT v.order_id) FILTER (counted) AS orders,
           <<whole: if(counted, v.units, 0)>> AS units, <<sum_if: v.revenue ; counted>> AS revenue,
           <<sum_if: platform_fee ; counted>> AS platform_fee, <<sum_if: tax ; counted>> AS tax,
           <<sum_if: ship_income ; counted>> AS ship_income, <<sum_if: ship_cost ; counted>> AS ship_cost,
           <<sum_if: refund ; counted>> AS refund, <<sum_if: v.total ; counted>> AS payout,
           <<sum_if: difference ; counted>> AS unexplained,
           count(DISTINCT v.order_id) FILTER (NOT counted) AS excluded_orders,
           <<sum_if: v.revenue ; NOT counted>> AS excluded_revenue
    FROM validated_sales v JOIN allocate_packages USING (source_file, row_index) GROUP BY ALL)
SELECT m.*, <<money: revenue + excluded_revenue>> AS gross_revenue, advertising, c.storage,
       <<money: payout + coalesce(advertising, 0) + coalesce(c.storage, 0)>> AS net_after_costs
FROM months m LEFT JOIN account_costs c ON c.store = m.store AND c.run_id = m.run_id AND c.charge_month = m.period
