WITH stores AS (
    SELECT site, period, store, count(DISTINCT sku) AS skus,
           sum(COLUMNS('^(in_transit|transfer|returned|(un)?sellable|lost|in_review|cancelled|total_units)$')),
           sum(aged) AS aged, sum(platform_units) AS platform_units,
           (SELECT sum(units) FROM trailing_sales t WHERE t.store = l.store AND t.period = l.period) AS own_units,
           sum(avg_stock) AS avg_stock
    FROM close_listings l GROUP BY site, period, store)
SELECT site, period, store, <<whole: COLUMNS(* EXCLUDE (site, period, store, avg_stock))>>, sum(avg_stock) AS avg_stock,
       30 * sum(s.avg_stock) / nullif(sum(s.platform_units), 0) AS turnover_days
FROM stores s GROUP BY site, period, ROLLUP (store)
