WITH records AS (
    SELECT 'sales' AS dataset, store, sale_month AS period, order_id, total AS amount FROM build_sales_dataset
    UNION ALL
    SELECT if(doc = 'FAC', 'invoice', 'credit_note'), store, charge_month, sale_key, amount FROM build_charge_datasets)
SELECT dataset, store, period, count(*) AS row_count, count(DISTINCT order_id) AS orders, <<sum: amount>> AS amount,
       (sum(count(*)) OVER (PARTITION BY dataset))::BIGINT AS dataset_rows
FROM records GROUP BY dataset, store, period
