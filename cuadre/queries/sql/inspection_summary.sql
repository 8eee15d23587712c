WITH inspected AS (
    SELECT *, count(*) OVER (PARTITION BY store, period) AS all_units
    FROM select_run JOIN return_inspections USING (store, run_id) WHERE <<month: reviewed_on>> = period),
labelled AS (
    SELECT *, unnest(['reason', 'result']) AS grouped_by, unnest([product_state, review_result]) AS label
           FROM inspected)
SELECT store, period, grouped_by, label, count(*) AS units, count(*) / max(all_units) AS share,
       count(*) FILTER (money_state = 'Reembolsado') AS refunded, count(*) FILTER (money_state = 'Conservado') AS kept,
       min(reviewed_on) AS first_day, max(reviewed_on) AS last_day
FROM labelled WHERE label IS NOT NULL GROUP BY ALL
