WITH mexican AS (SELECT * FROM sale_copies WHERE contains(source_file, 'Ventas_MX')),
children AS (
    SELECT c.source_file, c.row_index, c.parent_row, coalesce(p.refund, 0) <> 0 AS has_refund,
           has_refund AND regexp_matches(coalesce(lower(c.status), ''), 'devoluci|reembolso|cancelad')
               AND NOT regexp_matches(lower(c.status), 'te dimos el dinero|descartamos el producto') AS is_returned,
           (coalesce(c.units, 1) * coalesce(c.unit_price, 0))::DECIMAL(20,2) AS weight
    FROM mexican c JOIN mexican p ON p.source_file = c.source_file AND p.row_index = c.parent_row
    WHERE c.row_role = 'package_child'),
packages AS (
    SELECT source_file, parent_row, has_refund, sum(weight) FILTER (NOT is_returned) AS total_weight,
           CASE WHEN has_refund AND NOT bool_or(is_returned) THEN 'refund_without_identifiable_item'
                WHEN bool_and(is_returned) THEN 'fully_returned'
                WHEN total_weight <= 0 THEN 'no_unit_prices_to_split_on' END AS package_note
    FROM children GROUP BY source_file, parent_row, has_refund),
pots AS (
    UNPIVOT (SELECT k.source_file, k.parent_row, total_weight,
                    if(has_refund, coalesce(revenue, 0) + refund, revenue) AS revenue, fee_and_tax, ship_income,
                    ship_cost, exchange_ship_cost, declared_ship_cost, dimension_adjustment, discount,
                    if(has_refund, NULL, refund) AS refund, total
             FROM packages k JOIN mexican p ON p.source_file = k.source_file AND p.row_index = k.parent_row
             WHERE package_note IS NULL)
    ON COLUMNS(* EXCLUDE (source_file, parent_row, total_weight)) INTO NAME metric VALUE pot),
parts AS (
    SELECT *, <<divide: pot * weight ; total_weight>> AS part
    FROM children JOIN pots USING (source_file, parent_row) WHERE NOT is_returned),
settled AS (
    SELECT source_file, row_index, metric,
           part + if(row_number() OVER (pot ORDER BY weight DESC, row_index) = 1, pot - sum(part) OVER pot, 0) AS share
    FROM parts WINDOW pot AS (PARTITION BY source_file, parent_row, metric)),
shares AS (
    SELECT source_file, row_index, map_from_entries(list((metric, <<money: share>>))) AS s FROM settled GROUP BY ALL)
SELECT m.source_file, m.row_index, store, run_id, order_id, sku, row_role, package_id, units,
       coalesce(s['revenue'], revenue) AS revenue, coalesce(s['fee_and_tax'], fee_and_tax) AS fee_and_tax,
       coalesce(s['ship_income'], ship_income) AS ship_income, coalesce(s['ship_cost'], ship_cost) AS ship_cost,
       coalesce(s['exchange_ship_cost'], exchange_ship_cost) AS exchange_ship_cost,
       coalesce(s['declared_ship_cost'], declared_ship_cost) AS declared_ship_cost,
       coalesce(s['dimension_adjustment'], dimension_adjustment) AS dimension_adjustment,
       coalesce(s['discount'], discount) AS discount, coalesce(s['refund'], refund) AS refund,
       coalesce(s['total'], total) AS total, coalesce(NOT is_returned, false) AND package_note IS NULL AS allocated,
       coalesce(is_returned, false) AS is_returned, package_note
FROM mexican m LEFT JOIN shares USING (source_file, row_index) LEFT JOIN children USING (source_file, row_index)
LEFT JOIN packages k ON k.source_file = m.source_file AND k.parent_row = m.parent_row
WHERE NOT (row_role = 'package_parent' AND k.parent_row IS NOT NULL AND package_note IS NULL)
