SELECT store, period, <<ratio: count(*) FILTER (abnormal) ; count(row_index)>> AS after_sales_rate,
       <<ratio: <<sum: refund>> ; <<sum: gmv>> >> AS refund_rate, return_fee,
       count(*) FILTER (s.meaning = 'relisted') AS relisted_rows, count(*) FILTER (s.meaning = 'lost') AS lost_rows,
       count(*) FILTER (m.meaning = 'seller_keeps') AS seller_keeps_rows,
       <<sum_if: gmv ; s.meaning = 'lost'>> AS lost_gmv
FROM linked_fee_metrics LEFT JOIN month_sales USING (store, period)
LEFT JOIN glossary m ON m.kind = 'money_to' AND m.term = status
LEFT JOIN glossary s ON s.kind = 'stock_to' AND s.term = status
GROUP BY store, period, return_fee
