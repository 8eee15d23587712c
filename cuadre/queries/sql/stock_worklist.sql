WITH advised AS (
    SELECT *, CASE WHEN platform_units > 0 AND sellable <= 0 THEN 'stock_out'
                   WHEN sellable > 0 AND platform_units <= 0 THEN 'no_sales'
                   WHEN cover_days < 14 THEN 'reorder' WHEN cover_days > 120 THEN 'overstock' END AS supply,
           [a FOR a IN [if(to_discard > 0, 'discard', NULL), if(unsellable > 0, 'unsellable', NULL),
                        if(aged > 0, 'aged', NULL),
                        if(in_transit > 0 AND in_transit = total_units AND supply <> 'reorder', NULL, supply),
                        if(to_list > 0, 'unlisted', NULL)] IF a IS NOT NULL] AS actions,
           CASE WHEN list_contains(actions, 'stock_out') THEN 1 WHEN list_contains(actions, 'discard') THEN 2
                WHEN verdict <> 'agrees' THEN 3 ELSE 4 END AS priority
    FROM stock_reconciliation)
SELECT store, period, sku, row_number() OVER (PARTITION BY store, period ORDER BY priority, sellable DESC, sku)
       AS list_rank,
       priority, actions, verdict, sellable
FROM advised WHERE len(actions) > 0 OR verdict <> 'agrees'
