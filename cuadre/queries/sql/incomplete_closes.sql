SELECT store, period, count(*) AS files
FROM select_run JOIN export_catalog USING (store, run_id) WHERE report = 'sales' AND incomplete GROUP BY ALL
