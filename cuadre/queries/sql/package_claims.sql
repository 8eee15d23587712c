WITH placed AS (
    SELECT s.*, commission, row_number() OVER (sheet ORDER BY row_index) AS place,
           try_cast(regexp_extract(lower(status), '^paquete de (\d+) productos', 1) AS BIGINT) AS n,
           coalesce(n <= count(*) OVER sheet - place, false) AS is_parent
    FROM month_sales s JOIN split_commission USING (store, period, source_file, row_index)
    WINDOW sheet AS (PARTITION BY store, period, source_file)),
pairs AS (
    SELECT store, period, source_file, p.row_index AS parent_row, c.row_index, p.sale_no AS parent, c.sale_no,
           p.commission, [p.gmv, p.fee_and_tax, p.ship_income, p.ship_cost, p.refund, p.coupon] AS pots,
           CASE WHEN sum(c.units * c.unit_price) OVER package > 0 THEN c.units * c.unit_price
                WHEN sum(c.units) OVER package > 0 THEN c.units ELSE 1 END::DECIMAL(20,2) AS weight
    FROM placed p JOIN placed c USING (store, period, source_file)
    WHERE p.is_parent AND NOT c.is_parent AND c.place - p.place BETWEEN 1 AND p.n
    WINDOW package AS (PARTITION BY p.sale_no)),
parts AS (
    SELECT *, sum(weight) OVER (PARTITION BY parent, metric) AS all_weight,
           <<divide: pots[metric] * weight ; all_weight>> AS part
    FROM pairs, range(1, 7) AS metrics(metric)),
shares AS (
    SELECT *, part + if(row_number() OVER (pot ORDER BY weight DESC, sale_no) = 1, pots[metric] - sum(part) OVER pot,
           0) AS share
    FROM parts WINDOW pot AS (PARTITION BY parent, metric))
SELECT store, period, source_file, parent_row, row_index, parent, sale_no, list(share ORDER BY metric) AS share,
       max(commission * weight / all_weight) AS fee
FROM shares GROUP BY ALL
