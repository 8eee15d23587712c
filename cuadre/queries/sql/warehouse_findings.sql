SELECT store, period, 'space_and_ageing' AS code, 'medium' AS priority, <<sum: f.amount>> AS amount, NULL::BIGINT AS units,
       <<ratio: sum(f.amount) ; contribution>> AS share, NULL::DATE AS first_day, NULL::DATE AS last_day
FROM monthly_close JOIN bill_level_fees f USING (store, period)
WHERE fee IN ('Cargo por ampliar espacio en bodega', 'Cargo por exceder espacio en bodega',
              'Cargo por inventario antiguo en bodega')
GROUP BY store, period, contribution HAVING sum(f.amount) > 0
UNION ALL
SELECT store, period, 'inspection_period', 'medium', NULL, count(*),
       count(*) FILTER (<<month: reviewed_on>> = period) / count(*), min(reviewed_on), max(reviewed_on)
FROM monthly_close JOIN return_inspections USING (store, run_id) GROUP BY store, period
UNION ALL
SELECT store, period, 'storage_partial', 'low', accrued, NULL, days_covered / day(last_day(<<first_day: period>>)),
       first_day, s.last_day
FROM monthly_close JOIN storage_accrual_compare s USING (store, period)
WHERE cycle_day <> 1 AND days_covered < day(last_day(<<first_day: period>>))
