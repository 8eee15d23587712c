SELECT s.store, s.period, s.source_file, s.row_index, order_id, s.status, count(*) AS charges, <<sum: amount>> AS amount
FROM month_sales s JOIN charge_ledger c
  ON c.store = s.store AND c.period = s.period AND (sale_key IN (order_id, pack_id) OR pack_key IN (order_id, pack_id))
WHERE s.status ILIKE '%cancel%' AND NOT EXISTS (
    SELECT 1 FROM keyed_charges n
    WHERE n.store = s.store AND n.period = s.period AND n.doc = 'NC' AND n.order_key IN (s.order_id, s.pack_id))
GROUP BY 1, 2, 3, 4, 5, 6, site HAVING abs(sum(c.amount)) > <<limit: 0.05>>
