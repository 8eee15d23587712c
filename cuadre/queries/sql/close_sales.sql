WITH numbers AS (
    SELECT source_file, row_index, <<plain: total>> IS NULL AS blank_total,
           coalesce(<<plain: COLUMNS('^(units|unit_price|revenue|fee_and_tax|ship_income|ship_cost)$')>>, 0),
           coalesce(<<plain: COLUMNS('^(discount|refund|total)$')>>, 0)
    FROM order_rows),
typed AS (
    SELECT store, period, site, <<id: order_id>> AS order_id, <<id: pack_id>> AS pack_id,
           nullif(<<trim: status>>, '') AS status, nullif(<<trim: sku>>, '') AS sku,
           <<spanish_time: sold_at>> AS sold_at, n.*,
           <<money: if(site = 'pe' AND n.discount > 0, n.discount, 0)>> AS subsidy
    FROM select_run JOIN order_rows USING (store, run_id) JOIN numbers n USING (source_file, row_index))
SELECT store, period, source_file, row_index, order_id, pack_id, status, sku, sold_at,
       coalesce(<<month: sold_at>> = period, false) AS in_period, if(units = floor(units), units, 0)::BIGINT AS units,
       unit_price, revenue AS gmv, <<money: ship_income + subsidy>> AS ship_income, subsidy,
       -fee_and_tax AS fee_and_tax, -ship_cost AS ship_cost, -refund AS refund,
       <<money: if(blank_total, 0, revenue + t.ship_income + subsidy + t.fee_and_tax + t.ship_cost + t.refund - total)>>
           AS coupon,
       total AS payout, blank_total,
       regexp_matches(lower(coalesce(status, '')), 'devoluci|mediaci|cancel|reclamo|cambio|no entregado|rechaz')
           AS abnormal
FROM typed t
