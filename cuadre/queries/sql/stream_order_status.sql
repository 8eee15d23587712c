WITH snapshots AS (
    SELECT store, order_id, source_modified_at, source_file, count(*) AS row_count,
           first(status ORDER BY row_index) AS status, <<money: sum(total)>> AS payout
    FROM sale_copies WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT store, order_id, source_file, count(*) OVER same_order AS snapshots, row_count, status, payout,
       min(source_modified_at) OVER same_order AS first_seen
FROM snapshots WINDOW same_order AS (PARTITION BY store, order_id)
QUALIFY row_number() OVER (same_order ORDER BY source_modified_at DESC, source_file DESC) = 1
