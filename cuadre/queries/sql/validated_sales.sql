SELECT source_file, row_index, a.store, a.run_id, <<month: sold_at>> AS period, a.order_id, a.sku, a.units, a.revenue,
       a.fee_and_tax, a.total,
       <<money: list_sum([a.revenue, a.fee_and_tax, a.ship_income, a.ship_cost, a.exchange_ship_cost,
                          a.declared_ship_cost, a.dimension_adjustment, a.discount, a.refund])>> AS components,
       <<money: components - a.total>> AS difference, difference = 0 AS matches, a.total IS DISTINCT FROM 0 AS counted,
       CASE WHEN counted THEN NULL WHEN status ILIKE '%mediaci%' THEN 'mediation'
            WHEN status ILIKE '%cancel%' THEN 'cancelled' WHEN status ILIKE '%devoluci%' THEN 'returned'
            ELSE 'zero_payout' END AS exclusion_reason,
       <<divide: -a.revenue * 105 ; 1160>> AS tax, <<money: -(abs(a.fee_and_tax) - abs(tax))>> AS platform_fee,
       (SELECT first(c.sales_channel ORDER BY c.source_file, c.row_index) FROM clean_charges c
        WHERE c.doc = 'FAC' AND c.store = a.store AND c.run_id = a.run_id AND c.sale_key = a.order_id
          AND c.sales_channel IS NOT NULL) AS sales_channel
FROM allocate_packages a JOIN clean_sales USING (source_file, row_index)
