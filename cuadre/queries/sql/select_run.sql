WITH usable AS (
    SELECT store, run_id, site, window_start, downloaded_at, list(bill_month) AS bills
    FROM run_manifest JOIN export_catalog USING (store, run_id) WHERE site IN ('mx', 'cl', 'pe')
    GROUP BY ALL HAVING bool_or(report = 'sales') AND bool_or(report = 'invoice')),
tiers AS (
    SELECT store, period, run_id, site,
           CASE WHEN site = 'cl' AND list_has_all(bills, [period, <<month: <<first_day: period>> + 31>>]) THEN 1
                WHEN list_contains(bills, period) THEN 2
                WHEN period BETWEEN <<month: window_start>> AND <<month: downloaded_at>> THEN 3 ELSE 4 END AS tier
    FROM (SELECT DISTINCT store, period FROM run_manifest WHERE period IS NOT NULL) JOIN usable USING (store))
SELECT *, count(*) OVER same_close AS candidates
FROM tiers WINDOW same_close AS (PARTITION BY store, period)
QUALIFY row_number() OVER (same_close ORDER BY tier, run_id DESC) = 1
