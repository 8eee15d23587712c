WITH closes AS (SELECT store, period, site, run_id, gmv AS sales FROM monthly_close),
inspected AS (
    SELECT * FROM closes JOIN return_inspections USING (store, run_id) WHERE <<month: reviewed_on>> = period),
sums (site, period, section, label, amount, base) AS (
    SELECT site, period, 'tax', unnest(['gross', 'net', 'vat']), sum(withheld),
           unnest([sum(gmv), sum(gmv - vat_in_gmv), sum(vat_in_gmv)])
    FROM closes JOIN bridge_tax USING (store, period, site) WHERE site = 'mx' GROUP BY site, period
    UNION ALL
    SELECT c.site, c.period, 'fee', detail, sum(amount),
           (SELECT sum(sales) FROM closes o WHERE o.site = c.site AND o.period = c.period)
    FROM closes c JOIN month_charges USING (store, period) GROUP BY c.site, c.period, detail
    UNION ALL
    SELECT site, period, grouped_by, label, sum(units),
           (SELECT count(*) FROM inspected i WHERE i.site = c.site AND i.period = c.period)
    FROM closes c JOIN inspection_summary USING (store, period) GROUP BY site, period, grouped_by, label
    UNION ALL
    SELECT site, period, 'warehouse', 'total', sum(reported), sum(billed)
    FROM closes JOIN warehouse_fee_totals USING (store, period) WHERE outcome <> 'skipped' GROUP BY site, period
    UNION ALL
    SELECT site, period, 'storage', 'total', sum(accrued), sum(billed)
    FROM closes JOIN storage_accrual_compare USING (store, period) GROUP BY site, period)
SELECT site, period, section, label, <<money: amount>> AS amount, <<money: base>> AS base,
       <<ratio: sums.amount ; sums.base>> AS share
FROM sums
