WITH sales AS (SELECT *, row_number() OVER (ORDER BY store, period, source_file, row_index) AS sale_no
FROM split_packages),
payers AS (
    SELECT * FROM sales WHERE sku IS NULL AND abs(gmv) > 0.01
    QUALIFY count(*) OVER (PARTITION BY store, period, order_id) = 1),
pairs AS (
    SELECT p.sale_no AS payer, t.sale_no, p.commission,
           [p.gmv, p.fee_and_tax, p.ship_income, p.ship_cost, p.refund, p.coupon] AS pots,
           if(sum(t.units) OVER (PARTITION BY p.sale_no) > 0, t.units, 1) AS weight
    FROM payers p JOIN sales t USING (store, period, order_id) WHERE t.sku IS NOT NULL),
parts AS (
    SELECT *, sum(weight) OVER (PARTITION BY payer, metric) AS all_weight,
           <<divide: pots[metric] * weight ; all_weight>> AS part
    FROM pairs, range(1, 7) AS metrics(metric)),
shares AS (
    SELECT *, part + if(row_number() OVER (pot ORDER BY weight DESC, sale_no) = 1, pots[metric] - sum(part) OVER pot,
           0) AS share
    FROM parts WINDOW pot AS (PARTITION BY payer, metric)),
gains AS (
    SELECT sale_no, list(share ORDER BY metric) AS gain, max(commission * weight / all_weight) AS fee FROM shares
    GROUP BY ALL)
SELECT store, period, source_file, row_index, order_id, sku, units, <<money: gmv + coalesce(gain[1], 0)>> AS gmv,
       <<money: fee_and_tax + coalesce(gain[2], 0)>> AS fee_and_tax,
       <<money: ship_income + coalesce(gain[3], 0)>> AS ship_income,
       <<money: ship_cost + coalesce(gain[4], 0)>> AS ship_cost,
       <<money: refund + coalesce(gain[5], 0)>> AS refund, <<money: coupon + coalesce(gain[6], 0)>> AS coupon,
       commission + coalesce(fee, 0) AS commission, gain IS NOT NULL AS received
FROM sales LEFT JOIN gains USING (sale_no) WHERE sale_no NOT IN (SELECT payer FROM pairs)
