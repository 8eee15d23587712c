WITH batched AS (
    SELECT *, <<month: source_modified_at>> AS batch_month
    FROM sale_copies QUALIFY version = max(version) OVER (PARTITION BY record_no, batch_month)),
paired AS (
    SELECT *, {'status': status, 'refund': refund, 'total': total} AS fresh,
           lag(fresh) OVER (PARTITION BY record_no ORDER BY batch_month) AS held
    FROM batched)
SELECT batch_month, store, count(*) FILTER (held IS NULL) AS inserted,
       count(*) FILTER (held IS NOT NULL AND held IS DISTINCT FROM fresh) AS changed,
       count(*) FILTER (held IS NOT DISTINCT FROM fresh) AS unchanged,
       <<sum: coalesce(total, 0) - coalesce(held.total, 0)>> AS payout_change
FROM paired GROUP BY ALL
