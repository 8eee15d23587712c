WITH registered AS (
    SELECT term AS fee, meaning AS bucket FROM glossary
    WHERE kind = 'fee' AND meaning NOT IN ('commission', 'shipping', 'returns')),
lines AS (
    SELECT * FROM registered UNION ALL VALUES ('unknown_bill', 'unknown_bill'), ('unknown_order', 'unknown_order')),
posted AS (
    SELECT store, period, amount,
           CASE WHEN sold_at IS NULL AND fee IN (SELECT fee FROM registered) THEN fee
                WHEN sold_at IS NULL THEN 'unknown_bill' WHEN bucket = 'unclassified' THEN 'unknown_order' END AS fee
    FROM month_charges)
SELECT store, period, fee, bucket, <<sum: amount>> AS amount,
       <<money: sum(<<sum: posted.amount>>) OVER (PARTITION BY store, period, bucket)>> AS bucket_total
FROM (SELECT * FROM select_run, lines) LEFT JOIN posted USING (store, period, fee) GROUP BY store, period, fee, bucket
