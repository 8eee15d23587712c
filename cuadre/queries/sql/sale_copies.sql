SELECT s.*, source_modified_at, row_role, package_id, parent_row, record_seq, <<month: s.sold_at>> AS sale_month,
       CASE WHEN contains(source_file, 'Ventas_MX') THEN 'MXN' WHEN contains(source_file, 'Ventas_CL') THEN 'CLP'
            WHEN contains(source_file, 'Ventas_PE') THEN 'PEN' END AS currency,
       dense_rank() OVER (ORDER BY seller_id, s.order_id, s.sku, row_role, record_seq) AS record_no,
       row_number() OVER (ORDER BY source_modified_at, source_file, row_index) AS version
FROM clean_sales s JOIN package_roles USING (source_file, row_index) JOIN order_rows USING (source_file, row_index)
