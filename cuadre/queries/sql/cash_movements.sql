WITH split AS (
    SELECT *, [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
               FOR f IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
    FROM cash_lines WHERE line_text <> ''),
keyed AS (
    SELECT l.*, map_from_entries([(name, l.fields[n]) FOR name, n IN h.fields IF name IS NOT NULL]) AS f,
           contains(l.source_file, 'reserve-release-') AS released
    FROM split l JOIN split h ON h.source_file = l.source_file AND h.row_index = 1 WHERE l.row_index > 1)
SELECT source_file, row_index, store, run_id, if(released, 'release', 'settlement') AS feed,
       <<id: f['SOURCE_ID']>> AS payment_id, if(released, NULL, f['TRANSACTION_TYPE']) AS movement_type,
       make_timestamp(epoch_us(try_cast(if(released, f['DATE'], f['TRANSACTION_DATE']) AS TIMESTAMPTZ))) AS moved_at,
       <<money: if(released, 0, coalesce(<<plain: f['TRANSACTION_AMOUNT']>>, 0))>> AS gross,
       <<money: if(released, 0, coalesce(<<plain: f['FEE_AMOUNT']>>, 0))>> AS fee,
       <<money: if(released, 0, coalesce(<<plain: f['TAXES_AMOUNT']>>, 0))>> AS tax,
       <<money: if(released,
                   coalesce(<<plain: f['NET_CREDIT_AMOUNT']>>, 0) - coalesce(<<plain: f['NET_DEBIT_AMOUNT']>>, 0),
                   coalesce(<<plain: f['REAL_AMOUNT']>>, 0))>> AS net
FROM keyed
