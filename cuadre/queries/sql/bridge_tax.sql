WITH agreement AS (
    SELECT s.store, s.period, count(*) AS compared,
           count(*) FILTER (abs(fee_and_tax - billed) <= <<limit: 0.01>>) AS agreeing
    FROM month_sales s JOIN billed_commission b ON b.store = s.store AND b.period = s.period AND order_key = order_id
    WHERE abs(fee_and_tax) > if(site = 'cl', 0.5, 0.005) GROUP BY ALL)
SELECT store, period, site, gmv, withheld, vat_in_gmv,
       if(site = 'mx', <<ratio: withheld ; gmv>>, NULL) AS share_of_gross,
       if(site = 'mx', <<ratio: withheld ; gmv - vat_in_gmv>>, NULL) AS share_of_net,
       if(site = 'mx', <<ratio: withheld ; vat_in_gmv>>, NULL) AS share_of_vat,
       if(site = 'mx', NULL, <<money: withheld - return_fee>>) AS remainder, if(site = 'mx', NULL, tax) AS feed_tax,
       if(site = 'mx', NULL, coalesce(compared, 0)) AS compared,
       if(site = 'mx', NULL, coalesce(agreeing, 0)) AS agreeing
FROM select_run JOIN sales_metrics USING (store, period) JOIN linked_fee_metrics USING (store, period)
LEFT JOIN settlement_stats USING (store, period) LEFT JOIN agreement USING (store, period)
