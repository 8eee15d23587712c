WITH stocked AS (
    SELECT store, period, sku, true AS is_stocked,
           <<whole: COLUMNS('^(in_transit|(un)?sellable|aged|to_.*|total_units|platform_units)$')>>
    FROM close_listings WHERE sku IS NOT NULL GROUP BY ALL),
sides AS (
    SELECT store, period, sku, is_stocked, units,
           coalesce(COLUMNS('^(in_transit|(un)?sellable|aged|to_.*|total_units|platform_units)$'), 0)
    FROM stocked FULL JOIN (SELECT * FROM trailing_sales SEMI JOIN close_listings USING (store, period))
        USING (store, period, sku))
SELECT store, period, sku, in_transit, sellable, unsellable, aged, to_list, to_discard, total_units, platform_units,
       coalesce(units, 0) AS own_units,
       (SELECT <<whole: m.units>> FROM month_sales m
        WHERE m.store = s.store AND m.period = s.period AND m.sku = s.sku AND NOT abnormal) AS month_units,
       CASE WHEN units IS NULL AND platform_units > 0 THEN 'not_in_sales' WHEN is_stocked IS NULL THEN 'not_in_stock'
            WHEN abs(own_units - platform_units) * 20 <= greatest(40, platform_units) THEN 'agrees'
            WHEN own_units > platform_units THEN 'platform_under' ELSE 'platform_over' END AS verdict,
       if(platform_units > 0, <<ratio: 30 * sellable ; platform_units>>, NULL) AS cover_days,
       <<money: sellable * coalesce(unit_cost, 0)>> AS stock_value
FROM sides s LEFT JOIN (SELECT DISTINCT * FROM unit_costs) USING (store, sku)
