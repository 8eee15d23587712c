SELECT store, period, <<sum: amount>> AS billed, <<sum_if: amount ; channel = 'Si'>> AS deducted,
       <<sum_if: amount ; channel = 'No'>> AS invoiced, <<sum_if: amount ; channel = 'No aplica'>> AS cancelled,
       count(*) FILTER (channel = 'Si') AS deducted_rows, count(*) FILTER (channel = 'No') AS invoiced_rows,
       count(*) FILTER (channel = 'No aplica') AS cancelled_rows,
       <<money: coalesce(sum(amount) FILTER (is_reversal AND parent_channel = 'No'),
                         sum(amount) FILTER (is_reversal AND fee_level = 'bill'), 0)>> AS reversed,
       count(*) FILTER (is_reversal AND parent_channel = 'No') = 0 AS by_name, <<money: invoiced + reversed>> AS payable
FROM select_run LEFT JOIN month_charges USING (store, period) GROUP BY store, period
