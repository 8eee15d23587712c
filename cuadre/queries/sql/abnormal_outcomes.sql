WITH latest AS (
    SELECT store, run_id, order_id, true AS inspected, reviewed_on AS inspected_on, review_result AS finding
    FROM return_inspections
    QUALIFY row_number() OVER (PARTITION BY store, run_id, order_id ORDER BY source_file DESC, row_index DESC) = 1),
reviews AS (
    SELECT s.*, nullif(nullif(<<trim: review_result>>, ''), '-') AS verdict, <<date_parts: reviewed_at>> AS parts,
           <<in_year: parts ; year(s.sold_at)>>::DATE AS same_year
    FROM month_sales s JOIN order_rows USING (source_file, row_index) WHERE abnormal)
SELECT store, period, source_file, row_index, order_id,
       CASE WHEN verdict IS NOT NULL THEN 'sale' WHEN inspected THEN 'inspection' ELSE 'none' END AS verdict_source,
       CASE WHEN verdict IS NULL THEN inspected_on WHEN parts.y <> '' THEN <<in_year: parts ; parts.y>>::DATE
            WHEN same_year < sold_at::DATE THEN <<in_year: parts ; year(sold_at) + 1>>::DATE
            ELSE same_year END AS reviewed_on,
       CASE WHEN verdict IS NULL THEN finding = 'De nuevo a la venta' WHEN verdict = 'Apto para la venta' THEN true
            WHEN verdict IN ('No apto para la venta', 'Regresado al comprador') THEN false END AS resellable,
       CASE WHEN status ILIKE '%cancel%' THEN 'cancel'
            WHEN resellable OR (resellable IS NULL AND meaning = 'relisted') THEN 'back' ELSE 'other' END AS kind
FROM reviews LEFT JOIN latest USING (store, run_id, order_id) LEFT JOIN glossary g ON g.kind = 'stock_to'
    AND term = status
