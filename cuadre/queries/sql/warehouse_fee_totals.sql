WITH files AS (
    SELECT b.store, b.period, site, b.bill_month, cycle_day, source_file
    FROM billing_cycles b JOIN select_run r USING (store, period)
    LEFT JOIN export_catalog f
      ON f.store = b.store AND f.run_id = r.run_id AND report = 'warehouse_fees' AND f.bill_month = b.bill_month),
by_sheet AS (
    SELECT f.store, period, sheet, count(*) AS charges, <<sum: amount>> AS amount
    FROM files f JOIN warehouse_fee_rows USING (source_file)
    WHERE amount IS NOT NULL AND (cycle_day = 1 OR <<month: charged_on>> = period) GROUP BY ALL),
gaps AS (SELECT store, period, site, count(*) FILTER (source_file IS NULL) AS missing_bills FROM files GROUP BY ALL)
SELECT store, period,
       coalesce(list({'sheet': sheet, 'charges': charges, 'amount': amount} ORDER BY sheet) FILTER (charges > 0), [])
           AS sheets,
       <<sum: amount>> AS reported, warehouse AS billed, missing_bills,
       CASE WHEN missing_bills > 0 THEN 'skipped' WHEN abs(reported - billed) <= <<limit: 0.01>> THEN 'passed'
            ELSE 'failed' END AS outcome
FROM gaps JOIN bucket_totals USING (store, period) LEFT JOIN by_sheet USING (store, period)
GROUP BY store, period, site, warehouse, missing_bills
