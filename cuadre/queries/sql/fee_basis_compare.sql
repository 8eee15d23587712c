WITH stated AS (
    SELECT store, period, unnest(['commission', 'shipping', 'returns']) AS item,
           unnest([commission, ship_cost, return_fee]) AS statement
    FROM linked_fee_metrics JOIN sales_metrics USING (store, period)
    UNION ALL
    SELECT store, period, if(fee = 'unknown_bill', 'rest', fee), amount FROM bill_level_fees
    WHERE fee <> 'unknown_order'),
charged AS (
    SELECT store, period, CASE fee_level WHEN 'order' THEN bucket WHEN 'bill' THEN fee ELSE 'rest' END AS item, amount
    FROM month_charges)
SELECT store, period, item, statement, <<sum: amount>> AS billed, <<money: billed - statement>> AS difference
FROM stated LEFT JOIN charged USING (store, period, item) GROUP BY store, period, item, statement
