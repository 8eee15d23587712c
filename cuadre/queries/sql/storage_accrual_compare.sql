WITH closes AS (
    SELECT DISTINCT store, period, run_id, cycle_day, <<first_day: period>> AS opens
    FROM select_run JOIN billing_cycles USING (store, period)),
best AS (
    SELECT *, least(range_end, last_day(opens)) - greatest(range_start, opens) + 1 AS days_covered
    FROM closes JOIN export_catalog USING (store, run_id)
    WHERE cycle_day = 1 AND report = 'storage' AND range_start IS NOT NULL AND days_covered > 0
    QUALIFY row_number() OVER (PARTITION BY store, period ORDER BY days_covered DESC, source_file) = 1),
file_totals AS (
    SELECT source_file, arg_max(<<plain: r.cells[coalesce(list_position(h.cells, 'Total'), len(h.cells))]>>,
           r.row_index)
               AS accrued
    FROM storage_rows r JOIN storage_rows h USING (source_file, sheet)
    WHERE sheet = 'Resumen' AND h.row_index = 5 AND r.row_index > 5 GROUP BY ALL),
daily AS (
    SELECT store, period, cycle_day, min(stored_on) AS first_day, max(stored_on) AS last_day,
           count(DISTINCT stored_on) AS days_covered, <<sum: cost>> AS accrued
    FROM closes JOIN storage_daily USING (store, run_id) WHERE cycle_day <> 1 AND <<month: stored_on>> = period
    GROUP BY ALL),
compared AS (
    SELECT *, (SELECT <<sum: amount>> FROM charge_ledger c
               WHERE c.store = d.store AND c.period = d.period AND bucket = 'storage'
                 AND charged_at::DATE BETWEEN d.first_day + 1 AND d.last_day + 1) AS billed
    FROM daily d
    UNION ALL
    SELECT store, period, cycle_day, range_start, range_end, days_covered, coalesce(accrued, 0), storage_fees
    FROM best JOIN bucket_totals USING (store, period) LEFT JOIN file_totals USING (source_file))
SELECT *, <<money: billed - accrued>> AS difference FROM compared
