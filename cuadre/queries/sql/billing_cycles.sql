WITH votes AS (
    SELECT r.store, r.period, day(min(charged_at)) AS vote
    FROM select_run r JOIN export_catalog f USING (store, run_id)
    JOIN charge_ledger c ON c.store = r.store AND c.period = r.period AND c.source_file = f.source_file
    WHERE report = 'invoice' GROUP BY r.store, r.period, f.source_file, bill_month
    HAVING vote > 1 AND <<month: min(charged_at)>> = <<month: <<first_day: bill_month>> - 1>>
    UNION ALL
    SELECT store, period, day(range_start) FROM select_run JOIN export_catalog USING (store, run_id)
    WHERE report = 'storage' AND range_start IS NOT NULL),
winners AS (
    SELECT store, period, vote FROM votes GROUP BY store, period, vote
    QUALIFY row_number() OVER (PARTITION BY store, period ORDER BY count(*) DESC, vote) = 1),
bills AS (
    SELECT store, period, run_id, if(site = 'cl', coalesce(vote, 8), 1)::INT AS cycle_day,
           (<<first_day: period>> + to_months(ahead))::DATE AS bill_start, bill_start - 1 AS eve
    FROM select_run LEFT JOIN winners USING (store, period), (VALUES (0), (1)) AS months(ahead)
    WHERE ahead = 0 OR cycle_day <> 1)
SELECT b.store, period, <<month: bill_start>> AS bill_month, cycle_day,
       if(cycle_day = 1, bill_start, make_date(year(eve), month(eve), least(cycle_day, day(eve)))) AS cycle_start,
       if(cycle_day = 1, last_day(bill_start), eve + least(cycle_day, day(last_day(bill_start)))::INT - 1) AS cycle_end,
       count(source_file) > 0 AS present, coalesce(bool_or(still_open), false) AS still_open
FROM bills b LEFT JOIN export_catalog f
  ON f.store = b.store AND f.run_id = b.run_id AND report = 'invoice' AND f.bill_month = <<month: bill_start>>
GROUP BY b.store, period, cycle_day, bill_start, eve
