WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY record_no ORDER BY version) AS copy_no FROM sale_copies)
SELECT n.source_file, n.row_index, n.store, n.run_id, o.run_id AS previous_run, n.order_id, n.sale_month,
       o.status AS old_status, n.status AS new_status, o.total AS old_total, n.total AS new_total,
       <<money: coalesce(n.refund, 0) - coalesce(o.refund, 0)>> AS refund_change,
       <<money: coalesce(n.total, 0) - coalesce(o.total, 0)>> AS payout_change
FROM numbered n JOIN numbered o ON o.record_no = n.record_no AND o.copy_no = n.copy_no - 1
WHERE n.refund IS DISTINCT FROM o.refund OR n.total IS DISTINCT FROM o.total
