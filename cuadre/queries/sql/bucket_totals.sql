SELECT store, period, <<sum_if: amount ; bucket = 'ads'>> AS ads,
       <<sum_if: amount ; bucket = 'storage'>> AS storage_fees,
       <<sum_if: amount ; bucket = 'penalty'>> AS penalty, <<sum_if: amount ; bucket = 'misc'>> AS misc,
       <<sum_if: amount ; bucket = 'subscription'>> AS subscription_fees,
       <<sum_if: amount ; bucket IN ('storage', 'fulfillment', 'penalty')>> AS warehouse,
       <<sum_if: amount ; bucket = 'unknown_bill'>> AS unknown_bill,
       <<sum_if: amount ; bucket = 'unknown_order'>> AS unknown_order,
       <<sum_if: amount ; bucket <> 'unknown_order'>> AS bill_fees
FROM bill_level_fees GROUP BY ALL
