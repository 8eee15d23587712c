WITH parts AS (
    SELECT source_file, row_index, unnest(string_split(variant_text, '|')) AS part,
           generate_subscripts(string_split(variant_text, '|'), 1) AS part_no
    FROM sales_text),
pairs AS (
    SELECT source_file, row_index, trim(split_part(part, ':', 1)) AS name,
           arg_max(trim(part[instr(part, ':') + 1:]), part_no) AS value
    FROM parts WHERE contains(part, ':') GROUP BY ALL),
lists AS (
    SELECT source_file, row_index, list({'name': name, 'value': value} ORDER BY name) AS listed FROM pairs GROUP BY ALL)
SELECT source_file, row_index, trim(regexp_replace(tax_document, '^RFC:', '')) AS tax_id,
       if(regexp_matches(tax_use, '^[A-Z]\d\d .'), tax_use[:3], NULL) AS tax_use_code,
       if(tax_use_code IS NULL, NULL, rtrim(tax_use[5:], '.')) AS tax_use_label,
       CASE WHEN invoice_note ILIKE '%no adjunta%' THEN false WHEN invoice_note ILIKE '%adjunta%' THEN true END
           AS invoice_attached,
       if(variant_text IS NULL, NULL, coalesce(listed, [])) AS attributes
FROM sales_text LEFT JOIN lists USING (source_file, row_index)
