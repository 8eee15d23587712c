WITH placed AS (
    SELECT source_file, row_index, order_id, sku,
           row_number() OVER (PARTITION BY source_file ORDER BY row_index) AS place,
           count(*) OVER (PARTITION BY source_file) AS file_rows,
           try_cast(regexp_extract(lower(status), '^paquete de (\d+) productos?$', 1) AS BIGINT) AS n
    FROM clean_sales),
claimed AS (
    SELECT r.source_file, r.row_index, r.order_id, r.sku,
           CASE WHEN p.place = r.place THEN 'package_parent' WHEN p.place < r.place THEN 'package_child'
                ELSE 'standalone' END AS row_role,
           p.order_id AS package_id, p.row_index AS parent_row, p.n AS package_size
    FROM placed r LEFT JOIN (SELECT * FROM placed WHERE n <= file_rows - place) p
      ON p.source_file = r.source_file AND r.place - p.place BETWEEN 0 AND p.n
    QUALIFY row_number() OVER (PARTITION BY r.source_file, r.row_index ORDER BY p.place DESC) = 1)
SELECT *, row_number() OVER (PARTITION BY source_file, order_id, sku, row_role ORDER BY row_index) - 1 AS record_seq
FROM claimed
