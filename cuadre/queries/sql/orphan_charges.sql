SELECT store, period, coalesce(pack_key, sale_key) AS order_key, count(*) AS charges, <<sum: amount>> AS amount
FROM charge_ledger c JOIN select_run USING (store, period)
WHERE coalesce(pack_key, sale_key) IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM order_keys k
    WHERE k.store = c.store AND k.period = c.period AND (k.order_key = sale_key OR k.order_key = pack_key))
GROUP BY 1, 2, 3, site HAVING abs(sum(c.amount)) > <<limit: 0.05>>
