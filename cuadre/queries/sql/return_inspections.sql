SELECT source_file, row_index, store, run_id, <<id: order_id>> AS order_id, sku,
       try_strptime(regexp_extract(reviewed_on, '^\d\d-\d\d-\d{4}$'), '%d-%m-%Y')::DATE AS reviewed_on,
       coalesce(p.meaning, product_state) AS product_state, coalesce(r.meaning, review_result) AS review_result,
       coalesce(m.meaning, money_state) AS money_state
FROM inspection_rows
LEFT JOIN glossary p ON p.kind = 'english' AND p.term = product_state
LEFT JOIN glossary r ON r.kind = 'english' AND r.term = review_result
LEFT JOIN glossary m ON m.kind = 'english' AND m.term = money_state
