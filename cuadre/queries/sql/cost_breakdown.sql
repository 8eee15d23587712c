SELECT store, run_id, false AS is_total, charge_month, detail, category, count(*) AS charges,
       count(sale_key) AS tied_to_sale, <<sum: amount>> AS amount
FROM clean_charges WHERE doc = 'FAC' GROUP BY ALL
UNION ALL
SELECT store, run_id, true, NULL, NULL, NULL, count(*), count(sale_key), <<sum: amount>>
FROM clean_charges WHERE doc = 'FAC' GROUP BY ALL
