WITH owners AS (
    SELECT store, period, run_id, order_key, max(sale_no) AS sale_no
    FROM (SELECT *, unnest([order_id, pack_id]) AS order_key FROM month_sales) GROUP BY ALL)
SELECT DISTINCT sale_no, run_id, c.*
FROM owners o JOIN charge_ledger c
  ON c.store = o.store AND c.period = o.period AND (order_key = sale_key OR order_key = pack_key)
