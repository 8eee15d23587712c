WITH usable AS (
    SELECT with_short, store, run_id, site, window_start, downloaded_at, list(bill_month) AS bills
    FROM run_manifest JOIN export_catalog USING (store, run_id), (VALUES (true), (false)) AS readings(with_short)
    WHERE site IN ('mx', 'cl', 'pe') AND (with_short OR size_bytes > 0 AND NOT incomplete)
    GROUP BY ALL HAVING bool_or(report = 'sales') AND bool_or(report = 'invoice')),
choices AS (
    SELECT with_short, store, period, run_id, site,
           CASE WHEN site = 'cl' AND list_has_all(bills, [period, <<month: <<first_day: period>> + 31>>]) THEN 1
                WHEN list_contains(bills, period) THEN 2
                WHEN period BETWEEN <<month: window_start>> AND <<month: downloaded_at>> THEN 3 ELSE 4 END AS tier
    FROM (SELECT DISTINCT store, period FROM run_manifest WHERE period IS NOT NULL) JOIN usable USING (store)
    QUALIFY row_number() OVER (PARTITION BY with_short, store, period ORDER BY tier, run_id DESC) = 1),
months AS (
    SELECT store, period, first(site ORDER BY with_short) AS site, max(run_id) FILTER (NOT with_short) AS used_run,
           max(run_id) FILTER (with_short) AS best_run
    FROM choices GROUP BY ALL),
short_files AS (
    SELECT *, report IN ('sales', 'invoice', 'credit_note') AS has_records,
           report NOT IN ('collection', 'withdraw', 'after_collection', 'account_statement', 'stock_movements') AS used
    FROM export_catalog WHERE size_bytes <= 0 OR incomplete)
SELECT m.store, period, site, used_run, best_run, source_file, report,
       if(size_bytes <= 0, 'empty', 'incomplete') AS failure,
       CASE WHEN run_id = used_run THEN if(has_records, 'records_missing', 'report_missing')
            WHEN used_run IS NULL THEN 'not_closed' ELSE 'run_passed_over' END AS effect
FROM months m JOIN short_files f ON f.store = m.store AND run_id IN (used_run, best_run)
WHERE has_records OR bill_month IS NOT NULL OR (used AND run_id = used_run)
