WITH files AS (
    SELECT *, string_split(source_file, '/') AS parts, parts[-1] AS name, parts[:-2] AS folders,
           regexp_extract(lower(name), '_([a-z]+)(\d{4})\.[a-z]+$', ['m', 'y']) AS bill,
           regexp_extract(name, '^(\d\d-\d\d-)(\d\d)_(\d\d-\d\d-)(\d\d)_', ['a', 'ay', 'b', 'by']) AS span,
           try_strptime((span).a || '20' || (span).ay, '%d-%m-%Y')::DATE AS first_day,
           try_strptime((span).b || '20' || (span).by, '%d-%m-%Y')::DATE AS last_day,
           list_position(string_split('ene feb mar abr may jun jul ago sep oct nov dic', ' '),
                         CASE WHEN (bill).m = 'enero' THEN 'ene' WHEN (bill).m IN ('sept', 'set') THEN 'sep'
                              ELSE (bill).m END) AS month_no
    FROM export_files)
SELECT source_file, folders[1] AS store, folders[2] AS run_id,
       (SELECT first(meaning ORDER BY length(term) DESC, term) FROM glossary
        WHERE kind = 'file' AND contains(lower(name), term)) AS report,
       nullif(regexp_extract(name, '_(\d{6,})\.[^.]+$', 1), '') AS seller_id,
       (bill).y || '-' || lpad(month_no::VARCHAR, 2, '0') AS bill_month,
       if(last_day IS NULL, NULL, first_day) AS range_start, if(first_day IS NULL, NULL, last_day) AS range_end,
       size_bytes,
       coalesce(head_text ILIKE '%no pudimos mostrar algunos datos%', false) AS incomplete,
       coalesce(regexp_matches(lower(head_text), 'podr[ií]a tener cambios hasta el cierre'), false) AS still_open
FROM files
WHERE regexp_matches(lower(name), '\.(xlsx|xls|csv)$') AND NOT starts_with(name, '~$')
  AND NOT list_has_any(folders, ['data', 'tests'])
