WITH placed AS (
    SELECT *, least(16, row_number() OVER (PARTITION BY store, period
                                           ORDER BY abs(difference) DESC, source_file, row_index))::INT AS place
    FROM cash_reconciliation WHERE outcome = 'differ')
SELECT store, period, place, if(place < 16, min(order_id), NULL) AS order_id, count(*) AS row_count,
       <<sum: COLUMNS('^(payout|cash|difference)$')>>
FROM placed GROUP BY store, period, place
