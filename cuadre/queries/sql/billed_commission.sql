SELECT store, period, order_key, sum(amount) AS billed
FROM linked_charges WHERE bucket = 'commission' AND NOT is_reversal GROUP BY ALL
