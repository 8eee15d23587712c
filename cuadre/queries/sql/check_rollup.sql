WITH counted AS (
    SELECT * FROM failed_checks WHERE check_key = 'store_usable'
    UNION ALL SELECT * FROM failed_checks ANTI JOIN unusable_closes USING (store, period))
SELECT site, period, severity, check_key, count(DISTINCT store) AS store_count,
       list(DISTINCT store ORDER BY store) AS stores
FROM counted GROUP BY ALL
