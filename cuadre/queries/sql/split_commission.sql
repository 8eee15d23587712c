WITH based AS (
    SELECT s.*, abs(fee_and_tax)::DOUBLE AS weight, coalesce(o.billed, p.billed, 0)::DOUBLE AS billed,
           CASE WHEN o.billed IS NOT NULL THEN 'order' WHEN p.billed IS NOT NULL THEN 'pack' ELSE 'none' END AS basis
    FROM month_sales s
    LEFT JOIN billed_commission o ON o.store = s.store AND o.period = s.period AND o.order_key = order_id
    LEFT JOIN billed_commission p ON p.store = s.store AND p.period = s.period AND p.order_key = pack_id),
shared AS (
    SELECT *, if(basis = 'pack', coalesce(weight / nullif(sum(weight) OVER pack, 0), 1 / count(*) OVER pack),
           1) * billed
                  AS assigned,
           basis = 'none' OR NOT bool_or(basis = 'none') OVER (PARTITION BY store, period) AS absorbs
    FROM based WINDOW pack AS (PARTITION BY store, period, basis, pack_id)),
gaps AS (
    SELECT s.*, f.commission - sum(assigned) OVER (PARTITION BY store, period) AS gap,
           coalesce(weight / nullif(sum(weight) OVER peers, 0), 1 / count(*) OVER peers) AS portion
    FROM shared s JOIN linked_fee_metrics f USING (store, period) WINDOW peers AS (PARTITION BY store, period, absorbs))
SELECT store, period, source_file, row_index, order_id, basis, fee_and_tax,
       assigned + if(absorbs AND abs(gap) > 0.005, gap * portion, 0) AS commission, fee_and_tax - commission AS withheld
FROM gaps
