WITH outcomes AS (
    SELECT site, period, store,
           CASE WHEN decision = 'excluded' THEN 'excluded' WHEN errors > 0 THEN 'checks_failed'
                WHEN list_contains(blocking, 'ventas_incomplete') THEN 'data_incomplete' ELSE 'ok' END AS outcome
    FROM publish_gate
    UNION ALL
    SELECT arg_max(site, run_id), period, store, 'no_usable_run' FROM run_manifest
    WHERE period IS NOT NULL AND store NOT IN (SELECT store FROM select_run) GROUP BY period, store),
per_store AS (
    SELECT *, CASE outcome WHEN 'ok' THEN 0 WHEN 'checks_failed' THEN 1 WHEN 'data_incomplete' THEN 1 ELSE 2 END AS status,
           if(outcome = 'ok', 0, 2) AS strict_status, 1::BIGINT AS stores, (status < 2)::BIGINT AS written
    FROM outcomes)
SELECT * FROM per_store
UNION ALL
SELECT site, period, NULL, NULL, max(status), max(strict_status), count(*), <<whole: written>>
FROM per_store GROUP BY site, period
