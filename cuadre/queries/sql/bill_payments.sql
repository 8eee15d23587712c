WITH lines AS (
    SELECT b.*, f.source_file, sheet, payment_no, credit_note_no, pay_type, paid_on, charged_on, amount,
           sheet = 'summary' AND contains(pay_type, 'Nota') AS is_note,
           sheet = 'summary' AND NOT is_note AND <<trim: pay_type>> <> '' AS is_payment
    FROM billing_cycles b JOIN select_run r USING (store, period)
    LEFT JOIN export_catalog f
      ON f.store = b.store AND f.run_id = r.run_id AND report = 'payments' AND f.bill_month = b.bill_month
    LEFT JOIN payment_rows p ON p.source_file = f.source_file),
noted AS (
    SELECT *, list(credit_note_no) FILTER (is_note) OVER (PARTITION BY store, period, bill_month) AS notes FROM lines)
SELECT store, period, bill_month, count(source_file) > 0 AS has_file,
       (SELECT <<money: <<sum_if: c.amount ; channel = 'No'>>
                        + coalesce(sum(c.amount) FILTER (is_reversal AND parent_channel = 'No'),
                                   sum(c.amount) FILTER (is_reversal AND fee_level = 'bill'), 0)>>
        FROM charge_ledger c
        WHERE c.store = n.store AND c.period = n.period AND charged_at::DATE BETWEEN cycle_start AND cycle_end
       ) AS bill_payable,
       <<sum_if: amount ; is_payment>> AS paid, <<sum_if: amount ; is_note>> AS credit_notes,
       <<sum_if: amount ; sheet = 'detail' AND <<month: charged_on>> = period
                          AND list_contains(notes, payment_no) IS NOT true>> AS applied,
       list_sort(list_distinct(list(if(is_payment, pay_type, NULL)))) AS pay_types,
       max(paid_on) FILTER (is_payment) AS last_paid_on, paid <> 0
           AND count(*) FILTER (sheet = 'detail') > 0 AS complete
FROM noted n GROUP BY store, period, bill_month, cycle_start, cycle_end
