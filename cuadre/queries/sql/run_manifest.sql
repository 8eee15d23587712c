WITH folders AS (
    SELECT DISTINCT split_part(source_file, '/', 1) AS store, split_part(source_file, '/', 2) AS run_id
    FROM export_files WHERE regexp_matches(source_file, '^[^/]*/20[^/]*/')),
parsed AS (
    SELECT store, run_id, try_strptime(run_id[:8], '%Y%m%d')::DATE AS run_date,
           CASE WHEN json_valid(head_text) THEN if(json_type(head_text) = 'OBJECT', head_text, NULL) END AS manifest
    FROM folders LEFT JOIN export_files ON source_file = store || '/' || run_id || '/run_meta.json')
SELECT store, run_id, run_date, manifest IS NOT NULL AS has_manifest,
       coalesce(nullif(lower(json_extract_string(manifest, 'site')), ''), 'mx') AS site,
       coalesce(nullif(regexp_extract(json_extract_string(manifest, 'month'), '^\d{4}-(0[1-9]|1[0-2])$'), ''),
                <<month: run_date - INTERVAL 1 MONTH>>) AS period,
       try_cast(json_extract_string(manifest, 'downloaded_at') AS TIMESTAMP) AS downloaded_at,
       try_cast(regexp_extract(json_extract(manifest, 'sales_window_months'), '^[1-9]\d*$') AS INT) AS window_months,
       (downloaded_at::DATE - to_months(window_months))::DATE AS window_start
FROM parsed
