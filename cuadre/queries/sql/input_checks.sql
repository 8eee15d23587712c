SELECT store, period, site, 'store_usable' AS check_key, 'error' AS severity, 'failed' AS outcome
FROM select_run JOIN unusable_closes USING (store, period)
UNION ALL
SELECT store, period, site, 'ventas_incomplete', 'warn', 'failed'
FROM select_run JOIN incomplete_closes USING (store, period)
UNION ALL
SELECT store, period, site, 'billing_present', 'error',
       if(count(amount) > 0 AND bool_and(cycle_day = 1 OR present), 'passed', 'failed')
FROM select_run JOIN billing_cycles USING (store, period) LEFT JOIN month_charges USING (store, period) GROUP BY ALL
UNION ALL
SELECT store, r.period, r.site, 'sales_window', if(window_start IS NULL, 'warn', 'error'),
       CASE WHEN window_start IS NULL THEN 'skipped' WHEN window_start <= <<first_day: r.period>> THEN 'passed'
            ELSE 'failed' END
FROM select_run r JOIN run_manifest USING (store, run_id)
