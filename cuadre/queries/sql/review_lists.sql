WITH sales AS (
    SELECT v.*, a.package_id, a.package_note, s.sold_at
    FROM validated_sales v JOIN allocate_packages a USING (source_file, row_index)
    JOIN clean_sales s USING (source_file, row_index)),
lists AS (
    SELECT *, 'difference' AS list_name,
           row_number() OVER (PARTITION BY store, run_id ORDER BY abs(difference) DESC, source_file, row_index)
               AS list_rank
    FROM sales WHERE NOT sales.matches
    UNION ALL
    SELECT *, 'excluded',
           row_number() OVER (PARTITION BY store, run_id ORDER BY sold_at DESC NULLS LAST, source_file, row_index)
    FROM sales WHERE NOT counted
    UNION ALL
    SELECT *, 'package', row_number() OVER (PARTITION BY store, run_id ORDER BY source_file, row_index)
    FROM sales WHERE package_id IS NOT NULL)
SELECT store, run_id, list_name, list_rank, source_file, row_index, order_id, total, difference, exclusion_reason,
       package_id, package_note
FROM lists
