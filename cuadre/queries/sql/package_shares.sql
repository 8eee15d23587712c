SELECT store, period, source_file, parent_row, row_index, <<money: share[1]>> AS gmv,
       <<money: share[2]>> AS fee_and_tax, <<money: share[3]>> AS ship_income, <<money: share[4]>> AS ship_cost,
       <<money: share[5]>> AS refund, <<money: share[6]>> AS coupon, fee AS commission
FROM package_claims
