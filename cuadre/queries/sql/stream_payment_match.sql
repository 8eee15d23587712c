WITH charged AS (
    SELECT store, run_id, <<id: payment_id>> AS payment_id, count(*) AS charges, <<sum: amount>> AS billed
    FROM charge_rows WHERE amount IS NOT NULL GROUP BY 1, 2, 3),
moved AS (
    SELECT store, run_id, payment_id, count(*) AS movements, <<sum: net>> AS cash
    FROM cash_movements WHERE feed = 'settlement' GROUP BY ALL)
SELECT store, run_id, payment_id, coalesce(charges, 0) AS charges, coalesce(billed, 0) AS billed,
       coalesce(movements, 0) AS movements, coalesce(cash, 0) AS cash,
       CASE WHEN m.cash IS NULL THEN 'awaiting_cash' WHEN c.billed IS NULL THEN 'unbilled' ELSE 'matched' END AS state
FROM charged c FULL JOIN moved m USING (store, run_id, payment_id) WHERE payment_id IS NOT NULL
