WITH dated AS (SELECT * FROM run_manifest WHERE period IS NOT NULL AND run_date IS NOT NULL),
wanted AS (
    SELECT store, run_id, NULL AS bill_month, unnest(['sales', 'settlement', 'release', 'collection', 'withdraw',
                                                      'after_collection', 'account_statement']) AS report
    FROM dated
    UNION ALL
    SELECT store, run_id, NULL, unnest(['storage', 'stock', 'stock_movements', 'inspections'])
    FROM dated WHERE site <> 'pe'
    UNION ALL
    SELECT store, run_id, <<month: <<first_day: period>> + to_months(ahead)>>, 'invoice'
    FROM dated, (VALUES (0), (1), (2)) AS months(ahead) WHERE <<first_day: period>> + to_months(ahead) <= run_date)
SELECT w.store, w.run_id, w.report, w.bill_month, if(w.report = 'storage', 2, 1)::BIGINT AS expected,
       count(*) FILTER (size_bytes > 0) AS found, count(*) FILTER (size_bytes <= 0) AS empty_files,
       w.report NOT IN ('collection', 'withdraw', 'after_collection', 'account_statement', 'stock_movements')
           AS affects_close
FROM wanted w LEFT JOIN export_catalog c
  ON c.store = w.store AND c.run_id = w.run_id AND c.report = w.report
 AND (w.report <> 'invoice' OR c.bill_month = w.bill_month)
GROUP BY w.store, w.run_id, w.report, w.bill_month
HAVING found < expected
