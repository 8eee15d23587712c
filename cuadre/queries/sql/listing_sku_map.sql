WITH sold AS (
    SELECT a.store, a.run_id, listing_id, a.sku, <<whole: a.units>> AS units
    FROM allocate_packages a JOIN clean_sales USING (source_file, row_index)
    WHERE listing_id IS NOT NULL AND a.sku IS NOT NULL GROUP BY ALL)
SELECT *, count(*) OVER listing AS sku_count
FROM sold WINDOW listing AS (PARTITION BY store, run_id, listing_id)
QUALIFY row_number() OVER (listing ORDER BY units DESC, sku) = 1
