WITH lines AS (
    SELECT fate AS kind, * REPLACE (if(fate = 'normal', sku, NULL) AS sku) FROM costed_sales
    UNION ALL SELECT 'total', * REPLACE (NULL AS sku) FROM costed_sales)
SELECT store, period, kind, sku, count(*) AS row_count, <<whole: units>> AS units,
       <<sum: COLUMNS('^(gmv|ship_income)$')>>,
       sum(commission) AS commission, <<sum: COLUMNS('^(fee_and_tax|ship_cost|refund|coupon|cogs|profit)$')>>,
       <<ratio: sum(profit) ; sum(gmv + ship_income)>> AS margin
FROM lines GROUP BY store, period, kind, sku
