WITH lines AS (
    SELECT store, period, source_file, row_index, doc, <<id: charge_id>> AS charge_id,
           <<id: reverses_id>> AS reverses_id, <<id: sale_key>> AS sale_key, <<id: pack_key>> AS pack_key,
           <<id: payment_id>> AS payment_id, detail, channel, status, charged_at, sold_at, amount,
           coalesce(<<month: charged_at>> = period, false) AS in_period,
           coalesce(starts_with(detail, 'Anulación del cargo'), false) AS is_reversal
    FROM select_run JOIN charge_rows USING (store, run_id) WHERE amount IS NOT NULL),
traced AS (
    SELECT l.*, CASE WHEN NOT l.is_reversal THEN l.detail WHEN p.store IS NOT NULL THEN p.detail ELSE g.meaning END
           AS fee,
           p.channel AS parent_channel
    FROM lines l
    LEFT JOIN lines p ON p.store = l.store AND p.period = l.period
        AND p.charge_id = if(l.is_reversal, l.reverses_id, NULL)
    LEFT JOIN glossary g ON g.kind = 'reversal' AND g.term = l.detail
    QUALIFY row_number() OVER (PARTITION BY l.store, l.period, l.source_file, l.row_index
                               ORDER BY p.source_file DESC, p.row_index DESC) = 1)
SELECT t.*, coalesce(meaning, 'unclassified') AS bucket,
       CASE WHEN meaning IN ('commission', 'shipping', 'returns') THEN 'order' WHEN meaning IS NOT NULL THEN 'bill' END
           AS fee_level
FROM traced t LEFT JOIN glossary ON kind = 'fee' AND term = fee
