SELECT s.store, s.run_id, count(*) AS rows_in,
       count(*) FILTER (row_role = 'package_parent' AND v.store IS NULL) AS parents_removed,
       count(v.store) FILTER (row_role = 'package_parent') AS parents_kept, count(v.store) AS rows_out,
       count(*) FILTER (v.matches) AS matching, count(*) FILTER (NOT v.matches) AS differing,
       count(v.store) FILTER (v.matches IS NULL) AS unchecked, <<sum_if: difference ; NOT v.matches>> AS net_difference,
       coalesce(max(abs(difference)), 0) AS largest_difference
FROM sale_copies s LEFT JOIN validated_sales v USING (source_file, row_index)
WHERE contains(source_file, 'Ventas_MX') GROUP BY ALL
