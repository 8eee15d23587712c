SELECT c.store, c.period, source_file, row_index, order_key,
       if(order_key = sale_key, 'sale_key', 'pack_key') AS matched_on, bucket, is_reversal, in_period, amount
FROM charge_ledger c JOIN order_keys k
  ON k.store = c.store AND k.period = c.period AND in_month AND (order_key = sale_key OR order_key = pack_key)
QUALIFY row_number() OVER (PARTITION BY c.store, c.period, source_file, row_index ORDER BY matched_on DESC) = 1
