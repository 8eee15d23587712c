WITH texts AS (
    SELECT store, r.period, run_date, <<date_parts: regexp_extract(lower(updated_text), '\d\d? de \pL+')>> AS parts,
           <<in_year: parts ; year(run_date)>>::DATE AS same_year
    FROM select_run r JOIN run_manifest USING (store, run_id) JOIN stock_rows USING (store, run_id)),
snapshots AS (
    SELECT store, period, max(if(same_year > run_date + 1, <<in_year: parts ; year(run_date) - 1>>::DATE, same_year))
               AS snapshot_on
    FROM texts GROUP BY ALL)
SELECT store, period, sku, snapshot_on, <<whole: units>> AS units, <<sum: gmv>> AS gmv
FROM close_sales JOIN snapshots USING (store, period)
WHERE NOT abnormal AND sku IS NOT NULL AND sold_at::DATE BETWEEN snapshot_on - 30 AND snapshot_on GROUP BY ALL
