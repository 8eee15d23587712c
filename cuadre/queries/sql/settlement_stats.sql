WITH lines AS (
    SELECT *, movement_type = 'SETTLEMENT' AS settles, if(settles AND gross > 0, <<ratio: -tax ; gross>>, NULL) AS rate,
           median(rate) OVER (PARTITION BY store, period) AS middle
    FROM select_run JOIN cash_movements USING (store, run_id)
    WHERE feed = 'settlement' AND <<month: moved_at>> = period)
SELECT store, period, count(*) FILTER (settles) AS settlements, <<sum_if: COLUMNS('^(gross|fee|tax|net)$') ; settles>>,
       <<sum_if: net ; movement_type IN ('REFUND', 'DISPUTE')>> AS refunds, <<sum: net>> AS net_all,
       count(rate) AS rated, avg(rate) AS rate_mean, if(rated = 1, 0, stddev_samp(rate)) AS rate_stddev,
       middle AS rate_median,
       count(*) FILTER (round_even(round(rate * 10000, 9), 0) = round_even(round(middle * 10000, 9), 0)) AS at_median
FROM lines GROUP BY store, period, middle
