WITH notices AS (
    SELECT store, run_id,
           arg_min([text FOR text IN string_split(head_text, chr(10))
                    IF text ILIKE '%no pudimos mostrar algunos datos%'][-1], source_file) AS line
    FROM export_catalog JOIN export_files USING (source_file) WHERE report = 'sales' AND incomplete GROUP BY ALL)
SELECT m.store, m.period, m.site, m.run_id, DATE '2026-03-01' AS built_on, m.incomplete,
       coalesce(<<trim: line>>, '') AS notice, m.gmv, m.contribution,
       (SELECT <<sum: amount>> FROM bill_level_fees f
        WHERE f.store = m.store AND f.period = m.period AND bucket = 'storage') AS storage_billed,
       <<money: coalesce(accrued, 0)>> AS storage_accrued, <<money: m.gmv - e.gmv>> AS gmv_change,
       <<money: m.contribution - e.contribution>> AS contribution_change
FROM monthly_close m LEFT JOIN notices USING (store, run_id) LEFT JOIN storage_accrual_compare USING (store, period)
LEFT JOIN monthly_close e ON e.store = m.store AND e.site = m.site AND e.period = <<month: <<first_day: m.period>> - 1>>
