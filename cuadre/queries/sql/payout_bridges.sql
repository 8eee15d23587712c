WITH figures AS (
    SELECT *, [gmv, ship_income, -fee_and_tax, -ship_cost, -refund, -coupon] AS sold,
           [fee_and_tax, ship_cost, -withheld, -commission, -shipping] AS fees,
           [payout, partial_adj, withheld, -return_fee, -ads, -warehouse, -subscription_fees, -misc, -unknown_order,
            -unknown_bill] AS earned
    FROM close_figures),
bridges AS (
    SELECT store, period, 'payout' AS bridge, sold || [payout, payout - list_sum(sold)] AS amounts,
           ['gmv', 'ship_income', 'fee_and_tax', 'ship_cost', 'refund', 'coupon', 'payout', 'residual'] AS lines
    FROM figures
    UNION ALL
    SELECT store, period, 'fees', fees || [list_sum(fees)],
           ['fee_and_tax', 'ship_cost', 'withheld', 'commission', 'shipping', 'difference']
    FROM figures
    UNION ALL
    SELECT store, period, 'profit', earned || [list_sum(earned), -cogs, list_sum(earned) - cogs],
           ['payout', 'partial_adj', 'withheld', 'return_fee', 'ads', 'warehouse', 'subscription', 'misc',
            'unknown_order', 'unknown_bill', 'contribution', 'cogs', 'pretax_profit']
    FROM figures)
SELECT store, period, bridge, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line,
       <<money: unnest(amounts)>> AS amount
FROM bridges
