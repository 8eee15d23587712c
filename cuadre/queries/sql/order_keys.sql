SELECT store, period, order_key, bool_or(in_period) AS in_month
FROM (SELECT *, unnest([order_id, pack_id]) AS order_key FROM close_sales) WHERE order_key IS NOT NULL GROUP BY ALL
