SELECT store, run_id, payment_id, feed, count(*) AS movements, <<sum: net>> AS cash
FROM cash_movements m
WHERE payment_id IS NOT NULL AND (feed = 'release' OR NOT EXISTS (
    SELECT 1 FROM cash_movements r
    WHERE r.store = m.store AND r.run_id = m.run_id AND r.feed = 'release' AND r.payment_id IS NOT NULL))
GROUP BY ALL
