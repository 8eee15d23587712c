SELECT store, period FROM close_sales GROUP BY ALL HAVING count(sold_at) = 0
