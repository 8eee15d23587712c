SELECT store, run_id, 'unknown_site' AS problem FROM run_manifest WHERE site NOT IN ('mx', 'cl', 'pe')
UNION ALL
SELECT store, NULL, CASE WHEN count(*) FILTER (report = 'sales') = 0 THEN 'no_sales_export'
                         WHEN count(*) FILTER (report = 'invoice') = 0 THEN 'no_invoice' ELSE 'no_usable_run' END
FROM run_manifest ANTI JOIN select_run USING (store) LEFT JOIN export_catalog USING (store, run_id) GROUP BY store
