WITH steps AS (
    SELECT source_file, row_index, s.sold_at, unnest(['shipped', 'delivered']) AS step,
           unnest([<<date_parts: shipped_at>>, <<date_parts: delivered_at>>]) AS parts
    FROM clean_sales s JOIN sales_text USING (source_file, row_index)),
candidates AS (
    SELECT *, <<in_year: parts ; if(parts.y = '', year(sold_at) + shift, try_cast(parts.y AS INT))>> AS moment
    FROM steps, (VALUES (-1), (0), (1)) AS shifts(shift)),
nearest AS (
    SELECT source_file, row_index, step, first(moment ORDER BY abs(epoch(moment) - epoch(sold_at)), moment DESC)
           AS moment
    FROM candidates WHERE moment IS NOT NULL GROUP BY ALL)
SELECT source_file, row_index, sold_at, a.moment AS shipped_at, b.moment AS delivered_at,
       year(sold_at)::INT AS sale_year, <<month: sold_at>> AS sale_month,
       <<divide: date_diff('minute', sold_at, b.moment) ; 1440>>::DECIMAL(9,2) AS days_to_deliver,
       <<money: list_sum([revenue, fee_and_tax, ship_income, ship_cost, discount, refund])>> AS net_margin
FROM clean_sales
LEFT JOIN (SELECT * FROM nearest WHERE step = 'shipped') a USING (source_file, row_index)
LEFT JOIN (SELECT * FROM nearest WHERE step = 'delivered') b USING (source_file, row_index)
