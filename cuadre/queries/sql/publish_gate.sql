WITH judged AS (
    SELECT store, period, site, count(*) FILTER (severity = 'error') AS errors,
           count(*) FILTER (severity = 'warn') AS warnings,
           coalesce(list(check_key ORDER BY check_key) FILTER (severity = 'error' OR check_key = 'ventas_incomplete'),
               [])
               AS blocking,
           CASE WHEN bool_or(check_key = 'store_usable') THEN 'excluded' WHEN len(blocking) > 0 THEN 'blocked'
                ELSE 'published' END AS decision
    FROM select_run LEFT JOIN failed_checks USING (store, period, site) GROUP BY store, period, site)
SELECT store, period, site, decision, errors, warnings, blocking,
       bool_or(decision = 'published') OVER country
           AND NOT bool_or(decision = 'blocked') OVER country AS combined_published
FROM judged WINDOW country AS (PARTITION BY site, period)
