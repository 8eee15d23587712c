WITH digits AS (
    SELECT source_file, row_index,
           regexp_replace(COLUMNS('^(units|revenue|fee_and_tax|ship_income|.*ship_cost|dimension_adjustment)$'),
                          '[^0-9.-]', '', 'g'),
           regexp_replace(COLUMNS('^(discount|refund|total|unit_price)$'), '[^0-9.-]', '', 'g')
    FROM sales_text),
flags AS (
    SELECT source_file, row_index,
           CASE WHEN lower(COLUMNS('package_flag|ad_sale')) IN ('si', 'sí', 's', 'yes', 'y', 'true', '1') THEN true
                WHEN lower(COLUMNS('package_flag|ad_sale')) IN ('no', 'n', 'false', '0', 'no aplica') THEN false END
    FROM sales_text),
numbers AS (SELECT source_file, row_index, <<cents: COLUMNS(* EXCLUDE (source_file, row_index))>> FROM digits)
SELECT source_file, row_index, store, run_id,
       nullif(regexp_extract(source_file, '_(\d{6,})\.[^./]+$', 1), '') AS seller_id, order_id, pack_id,
       <<spanish_time: sold_at>> AS sold_at, status, status_detail, f.package_flag, f.ad_sale,
       if(n.units = floor(n.units), n.units::BIGINT, NULL) AS units,
       n.revenue, n.fee_and_tax, n.ship_income, n.ship_cost, n.exchange_ship_cost, n.declared_ship_cost,
       n.dimension_adjustment, n.discount, n.refund, n.total, n.unit_price, sku, listing_id, title, carrier
FROM sales_text JOIN flags f USING (source_file, row_index) JOIN numbers n USING (source_file, row_index)
