WITH counted AS (
    SELECT store, period, site, nullif(<<trim: sku>>, '') AS sku,
           coalesce(COLUMNS('^(in_transit|transfer|returned|(un)?sellable|lost|in_review|cancelled|aged|to_.*)$'), 0),
           coalesce(sales30_units, 0) AS platform_units, if(NOT isnan(avg_stock), avg_stock, 0) AS avg_stock
    FROM select_run JOIN stock_rows USING (store, run_id) WHERE listing_code IS NOT NULL)
SELECT *, in_transit + transfer + returned + sellable + unsellable + lost + in_review + cancelled AS total_units
       FROM counted
