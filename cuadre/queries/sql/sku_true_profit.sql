WITH lines AS (
    SELECT 'sku' AS kind, * FROM costed_sales WHERE fate IN ('normal', 'other')
    UNION ALL SELECT fate, * REPLACE (NULL AS sku) FROM costed_sales WHERE fate IN ('cancel', 'back')
    UNION ALL SELECT 'total', * REPLACE (NULL AS sku) FROM costed_sales)
SELECT store, period, kind, sku, count(*) AS row_count, <<whole: units>> AS units,
       <<sum: COLUMNS('^(gmv|ship_income)$')>>,
       sum(commission) AS commission, <<sum: COLUMNS('^(fee_and_tax|ship_cost|refund|coupon|cogs|profit)$')>>,
       <<ratio: sum(profit) ; sum(gmv + ship_income)>> AS margin, <<whole: if(fate = 'other', units, 0)>> AS lost_units,
       <<ratio: lost_units ; sum(units)>> AS lost_share
FROM lines GROUP BY store, period, kind, sku
