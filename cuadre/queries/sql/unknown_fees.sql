WITH covered AS (
    SELECT 'unregistered' AS finding, * FROM month_charges WHERE bucket = 'unclassified'
    UNION ALL
    SELECT 'order_fee_without_sale', * FROM month_charges WHERE NOT is_reversal AND fee_level = 'order'
    QUALIFY count(sold_at) OVER (PARTITION BY store, period, detail) = 0
    UNION ALL
    SELECT 'bill_fee_with_sale', * FROM month_charges WHERE NOT is_reversal AND fee_level = 'bill'
           AND sold_at IS NOT NULL)
SELECT store, period, finding, detail, count(*) AS charges, <<sum: amount>> AS amount,
       list_sort(list_distinct(list(channel))) AS channels
FROM covered GROUP BY ALL
