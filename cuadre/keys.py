"""Composite key definitions. Marketplace IDs are not unique across stores, so keys include the store or source file."""

# Identifies a run: one download directory of one store.
RUN = ("store", "run_id")

# Partition column for decoded tables: the month in which the run was downloaded.
RUN_MONTH = "run_month"

# Identifies a row in an exported file. Sorting ascending by this key gives "file order".
ROW_KEY = ("source_file", "row_index")

# Columns that trace a row back to its source.
LINEAGE_COLUMNS = (*ROW_KEY, *RUN)

# Identifies a store's accounting month.
STORE_MONTH_KEY = ("store", "period")

# Identifies a close: a store's accounting month, its source run and that run's country.
CLOSE_KEY = (*STORE_MONTH_KEY, "run_id", "site")

# Groups all stores by country and month: the coarsest grain with a single currency.
COUNTRY_MONTH_KEY = ("site", "period")
