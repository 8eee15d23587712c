WITH grouped AS (
    SELECT store, period, status, count(*) AS row_count, <<whole: units>> AS units, <<sum: COLUMNS('^(gmv|refund)$')>>
    FROM month_sales WHERE abnormal GROUP BY store, period, ROLLUP (status))
SELECT g.*, <<ratio: refund ; gmv>> AS refund_ratio,
       if(status IS NULL, NULL, coalesce(m.meaning, 'unconfirmed')) AS money_to,
       if(status IS NULL, NULL, coalesce(s.meaning, 'unconfirmed')) AS stock_to
FROM grouped g LEFT JOIN glossary m ON m.kind = 'money_to' AND m.term = status
LEFT JOIN glossary s ON s.kind = 'stock_to' AND s.term = status
