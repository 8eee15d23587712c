WITH RECURSIVE tied AS (
    SELECT store, period, ['o' || order_id, 'o' || pack_id] AS nodes FROM close_sales
    UNION
    SELECT store, period, ['o' || sale_key, 'o' || pack_key, 'p' || payment_id] FROM charge_ledger),
edges AS (
    SELECT DISTINCT store, period, a, b FROM tied, unnest(nodes) AS x(a), unnest(nodes) AS y(b)
    WHERE a IS NOT NULL AND b IS NOT NULL),
reach(store, period, origin, node) AS (
    SELECT store, period, a, a FROM edges GROUP BY store, period, a HAVING a = min(b)
    UNION
    SELECT r.store, r.period, origin, b
    FROM reach r JOIN edges e ON e.store = r.store AND e.period = r.period AND a = node AND b > origin),
clusters AS (SELECT store, period, node, min(origin)[2:] AS cluster_key FROM reach WHERE origin < 'p' GROUP BY ALL),
sold AS (
    SELECT store, period, cluster_key, count(*) AS sale_rows, <<sum: payout>> AS payout
    FROM (SELECT *, 'o' || coalesce(order_id, pack_id) AS node FROM close_sales) JOIN clusters
        USING (store, period, node)
    GROUP BY ALL HAVING bool_or(in_period)),
paid AS (
    SELECT store, period, cluster_key, count(DISTINCT node) AS payments, <<money: sum(net)>> AS cash
    FROM clusters JOIN select_run USING (store, period)
    LEFT JOIN (SELECT store, run_id, 'p' || payment_id AS node, net FROM cash_movements WHERE feed = 'settlement')
        USING (store, run_id, node)
    WHERE node >= 'p' GROUP BY ALL)
SELECT store, period, cluster_key, sale_rows, coalesce(payments, 0) AS payments, payout, cash,
       abs(cash - payout) <= <<limit: 0.05>> AS agrees
FROM sold JOIN select_run USING (store, period) LEFT JOIN paid USING (store, period, cluster_key)
