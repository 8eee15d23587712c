WITH sales AS (SELECT *, <<month: sold_at>> AS sale_month FROM close_sales WHERE sold_at IS NOT NULL),
months AS (
    SELECT store, period, site, sale_month, <<sum: COLUMNS('^(gmv|fee_and_tax)$')>>,
           list_distinct(list(order_id)) AS order_ids, list_distinct(list(order_id) || list(pack_id)) AS month_keys
    FROM sales JOIN select_run USING (store, period) GROUP BY store, period, site, sale_month),
hits AS (
    SELECT store, period, sale_month, sum(amount) AS billed,
           list(if(list_contains(month_keys, sale_key), sale_key, pack_key)) AS hit_keys
    FROM months JOIN charge_ledger USING (store, period)
    WHERE bucket = 'commission' AND NOT is_reversal
      AND (list_contains(month_keys, sale_key) OR list_contains(month_keys, pack_key))
    GROUP BY ALL),
covered AS (
    SELECT *, <<ratio: len(list_intersect(order_ids, coalesce(hit_keys, []))) ; len(order_ids)>> AS coverage,
           coverage >= if(site = 'mx', 0.5, 0.95) AS measured, coalesce(billed, 0) AS hit, measured
               AND gmv > 0 AS informs
    FROM months LEFT JOIN hits USING (store, period, sale_month)),
taxed AS (
    SELECT *, sum(fee_and_tax - hit) FILTER (informs) OVER same_close AS all_tax,
           sum(gmv) FILTER (informs) OVER same_close AS all_gmv,
           min(<<ratio: hit ; gmv>>) FILTER (informs) OVER same_close AS lowest,
           CASE WHEN measured THEN fee_and_tax - hit WHEN all_gmv > 0 THEN <<divide: gmv * all_tax ; all_gmv>>
                WHEN site = 'mx' THEN <<divide: gmv * 9.05 ; 100>> ELSE 0 END AS tax
    FROM covered WINDOW same_close AS (PARTITION BY store, period))
SELECT store, period, sale_month, gmv, fee_and_tax, coverage, measured, <<money: fee_and_tax - tax>> AS commission,
       <<money: tax>> AS tax,
       coalesce(NOT measured AND site = 'mx' AND gmv > 0 AND round(lowest - <<ratio: commission ; gmv>>, 12) > 0.03,
           false)
           AS suspect
FROM taxed
