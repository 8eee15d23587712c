WITH sides AS (
    SELECT 'source' AS side, 1.00 AS "rows", * FROM clean_sales WHERE contains(source_file, 'Ventas_MX')
    UNION ALL BY NAME
    SELECT 'output' AS side, 1.00 AS "rows", * FROM allocate_packages)
SELECT store, run_id, metric, <<sum_if: figure ; side = 'source'>> AS source_value,
       <<sum_if: figure ; side = 'output'>> AS output_value, <<money: output_value - source_value>> AS difference
FROM sides UNPIVOT INCLUDE NULLS (figure FOR metric IN (
    "rows", revenue, fee_and_tax, ship_income, ship_cost, exchange_ship_cost, declared_ship_cost,
    dimension_adjustment, discount, refund, total))
GROUP BY store, run_id, metric
