SELECT store, period, coupon, count(*) AS row_count, <<money: coupon * count(*)>> AS amount
FROM month_sales WHERE abs(coupon) > <<limit: 0.02>> GROUP BY store, period, coupon
