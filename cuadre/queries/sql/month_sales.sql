SELECT *, row_number() OVER (ORDER BY store, period, source_file, row_index) AS sale_no
FROM close_sales JOIN (SELECT store, period, run_id, site FROM select_run) USING (store, period) WHERE in_period
