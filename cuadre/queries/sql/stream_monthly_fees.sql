SELECT store, charge_month, category, count(*) AS charges, count(status) AS voided, <<sum: amount>> AS amount
FROM build_charge_datasets GROUP BY ALL
