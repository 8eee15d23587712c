WITH inputs AS (
    SELECT site, period, store,
           unnest([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 15, 16, 17, 18, 19]) AS place,
           unnest(['gmv', 'ship_income', 'coupon', 'revenue', 'refund', 'partial_adj', 'net_sales', 'commission',
                   'ship_cost', 'return_fee', 'unknown_order', 'order_fees', 'order_margin', 'unknown_bill',
                   'bill_fees',
                   'contribution', 'cogs', 'pretax_profit']) AS line,
           unnest([gmv, ship_income, -coupon, NULL, -refund, partial_adj, NULL, -commission, -ship_cost, -return_fee,
                   -unknown_order, NULL, NULL, -unknown_bill, NULL, NULL, -cogs, NULL]) AS ordered
    FROM close_figures
    UNION ALL
    SELECT site, period, store, 14, fee, -amount FROM monthly_close JOIN bill_level_fees USING (store, period)
    WHERE fee NOT IN ('unknown_bill', 'unknown_order')),
charged AS (
    SELECT store, period, -sum(amount) AS charged,
           CASE bucket WHEN 'commission' THEN 'commission' WHEN 'shipping' THEN 'ship_cost'
                WHEN 'returns' THEN 'return_fee'
                WHEN 'unclassified' THEN if(sold_at IS NULL, 'unknown_bill', 'unknown_order') ELSE fee END AS line
    FROM month_charges GROUP BY ALL),
bases AS (
    SELECT site, period, store, place, line, unnest(['order', 'billed']) AS basis,
           unnest([ordered, if(place IN (8, 9, 10, 11, 14, 15), coalesce(charged, 0), ordered)]) AS own
    FROM inputs LEFT JOIN charged USING (store, period, line)),
summed AS (
    SELECT *, row_number() OVER above AS line_no,
           coalesce(own, CASE line WHEN 'order_fees' THEN sum(own) FILTER (place >= 8) OVER above
                                   WHEN 'bill_fees' THEN sum(own) FILTER (place >= 14) OVER above
                                   ELSE sum(own) OVER above END) AS amount
    FROM bases WINDOW above AS (PARTITION BY store, period, basis ORDER BY place, line))
SELECT site, period, store, line_no::INT AS line_no, line, <<sum_if: amount ; basis = 'billed'>> AS billed_basis,
       <<sum_if: amount ; basis = 'order'>> AS order_basis, <<money: billed_basis - order_basis>> AS difference
FROM summed GROUP BY site, period, line_no, line, ROLLUP (store)
