SELECT c.*, coalesce(k.order_key, pack_key) AS order_key
FROM charge_ledger c LEFT JOIN order_keys k ON k.store = c.store AND k.period = c.period AND k.order_key = c.sale_key
