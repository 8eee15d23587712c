SELECT source_file, row_index, store, run_id, source_modified_at,
       <<text: COLUMNS(* EXCLUDE (source_file, row_index, store, run_id, source_modified_at))>>
FROM order_rows
