SELECT site, period, store, line_no, line, order_basis AS amount,
       <<ratio: order_basis ; first(order_basis) OVER (PARTITION BY site, period, store ORDER BY line_no)>> AS gmv_share
FROM profit_and_loss_billed
