WITH folded AS (
    SELECT *, regexp_extract(category, '^(commission|shipping)(_reversal)?$', 1) AS base FROM build_charge_datasets
    WHERE doc = 'FAC' AND sale_key IS NOT NULL AND category IS NOT NULL)
SELECT store, sale_key AS order_id, <<money: sum(amount) FILTER (base = 'commission')>> AS commission,
       <<money: sum(amount) FILTER (base = 'shipping')>> AS shipping,
       <<money: sum(amount) FILTER (category = 'return_fee')>> AS return_fee,
       <<money: sum(amount) FILTER (base = '' AND category <> 'return_fee')>> AS other_fees,
       <<money: list_sum([commission, shipping, return_fee, other_fees])>> AS fee_total
FROM folded GROUP BY store, sale_key
