"""Queries that clean sales and charges and deduplicate records across overlapping downloads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cuadre.jobs import build
from cuadre.keys import LINEAGE_COLUMNS
from cuadre.models import fee_buckets, risk
from cuadre.operators import charges, sales, snapshots
from cuadre.operators.profile import order_profile
from cuadre.queries.common import columns
from cuadre.scratch import new_scratch_path
from cuadre.sources.tables import ParquetTables
from cuadre.sources.views import views_of
from cuadre.sources.workbooks import LATEST_RUNS, RECORD_REPORTS


def _load_order_rows(spark: SparkSession, data_dir: str, *cells: str) -> DataFrame:
    """Load raw sales rows, selecting the columns that identify a record plus any extra columns in ``cells``."""
    base_columns = (
        *LINEAGE_COLUMNS,
        "source_modified_at",
        "order_id",
        "sku",
        "status",
        "sold_at",
    )
    return ParquetTables(spark, data_dir)["order_rows"].selectExpr(
        *base_columns, *cells
    )


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise text and parse amounts, flags and dates in the raw sales rows. Missing values stay null."""
    return columns(
        sales.clean_sales(ParquetTables(spark, data_dir)["order_rows"]),
        """source_file row_index store run_id seller_id order_id pack_id sold_at status status_detail package_flag
        ad_sale units revenue fee_and_tax ship_income ship_cost exchange_ship_cost declared_ship_cost
        dimension_adjustment discount refund total unit_price sku listing_id title carrier""",
    )


def sale_derived_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each sale's month, shipping dates with the year inferred, days to deliver and net margin."""
    orders_df = _load_order_rows(
        spark, data_dir, "shipped_at", "delivered_at", *sales.MARGIN_COMPONENTS
    )
    return columns(
        sales.with_delivery_and_margin(
            sales.with_sale_month(sales.clean_sales(orders_df))
        ),
        "source_file row_index sold_at shipped_at delivered_at sale_year sale_month days_to_deliver net_margin",
    )


def split_composite_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each sale's tax ID, tax use, invoice flag and variant attributes from composite fields."""
    orders_df = _load_order_rows(
        spark, data_dir, "tax_document", "tax_use", "invoice_note", "variant_text"
    )
    return columns(
        sales.split_composite_fields(sales.clean_sales(orders_df)),
        "source_file row_index tax_id tax_use_code tax_use_label invoice_attached attributes",
    )


def package_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each sales row's package role from row order and assign sequence numbers to rows with the same key."""
    return columns(
        snapshots.sale_copies(_load_order_rows(spark, data_dir)),
        "source_file row_index order_id sku row_role package_id parent_row package_size record_seq",
    )


def clean_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice and credit-note lines with exact IDs, normalised text, fee category and charge month."""
    tables = ParquetTables(spark, data_dir)
    return columns(
        charges.clean_charges(tables["charge_rows"], tables.glossary),
        """source_file row_index store run_id doc invoice_no charge_id reverses_id sale_key pack_key payment_id
        detail category status sales_channel listing_id charged_at sold_at charge_month amount sale_total""",
    )


def phrase_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report glossary coverage: charges categorised by each phrase, unused phrases and unmatched charges."""
    tables = ParquetTables(spark, data_dir)
    return columns(
        charges.phrase_coverage(
            charges.normalise_charges(tables["charge_rows"]), tables.glossary
        ),
        "phrase category finding matched wordings charges amount",
    )


def build_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales, invoice and credit-note datasets from raw workbooks and list the records written."""
    tables = ParquetTables(spark, data_dir)
    output_dir = new_scratch_path(spark, "datasets")
    build.build_from_workbooks(tables["workbooks"], tables.glossary, output_dir)
    datasets = (
        build.record_dataset(spark, output_dir, name) for name in RECORD_REPORTS
    )
    record_dfs = (
        build.record_outline(dataset.name, build.read_for_outline(dataset))
        for dataset in datasets
    )
    return reduce(DataFrame.union, record_dfs)


def build_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the datasets from raw workbooks and return the build status per store and overall.

    Only files in each store's latest run can fail the build; failures in older runs are informational.
    """
    tables = ParquetTables(spark, data_dir)
    output_dir = new_scratch_path(spark, "datasets")
    result = build.build_from_workbooks(
        tables["workbooks"], tables.glossary, output_dir, current_runs=[LATEST_RUNS]
    )
    return columns(
        result.status,
        "store files_ok records failed_current failed_older state older_only",
    )


def build_sales_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each sale, partitioned by seller and month, and read the dataset back."""
    record_versions = build.sale_copies(ParquetTables(spark, data_dir)["order_rows"])
    (dataset,) = build.build_datasets(
        spark, record_versions, new_scratch_path(spark, "datasets")
    )
    column_names = """source_file row_index store run_id seller_id order_id sku row_role record_seq sold_at sale_month
        currency status units revenue fee_and_tax refund total"""
    return dataset.read(*column_names.split())


def build_charge_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each invoice and credit-note line, and return the union of both datasets.

    Both datasets are partitioned by store and month.
    """
    tables = ParquetTables(spark, data_dir)
    record_versions = build.charge_copies(tables["charge_rows"], tables.glossary)
    invoices, credit_notes = build.build_datasets(
        spark, record_versions, new_scratch_path(spark, "datasets")
    )
    column_names = """source_file row_index doc store run_id charge_id charged_at charge_month detail category status sale_key
        payment_id listing_id amount"""
    return invoices.read(*column_names.split()).union(
        credit_notes.read(*column_names.split())
    )


def query_dataset_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the datasets, register them as views, and summarise each by store and month with Spark SQL."""
    tables = ParquetTables(spark, data_dir)
    record_versions = build.sale_copies(tables["order_rows"]) | build.charge_copies(
        tables["charge_rows"], tables.glossary
    )
    with views_of(
        build.build_datasets(
            spark, record_versions, new_scratch_path(spark, "datasets")
        )
    ) as views:
        return spark.sql(build.activity_sql(views))


def merge_sales_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each month's downloads into the sales dataset and count inserted, restated and unchanged records."""
    merge_stats_df = build.merge_sales(
        ParquetTables(spark, data_dir)["order_rows"],
        new_scratch_path(spark, "datasets"),
    )
    return columns(
        merge_stats_df, "batch_month store inserted changed unchanged payout_change"
    )


def merge_charge_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each month's bills into the charge datasets and count inserted, changed and unchanged records.

    A charge counts as changed when it is voided or repriced.
    """
    tables = ParquetTables(spark, data_dir)
    merge_stats_df = build.merge_charges(
        tables["charge_rows"], tables.glossary, new_scratch_path(spark, "datasets")
    )
    return columns(
        merge_stats_df,
        "dataset batch_month store inserted changed unchanged amount_change",
    )


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change that a later download made to the refund or payout of a previously reported sale."""
    orders_df = _load_order_rows(spark, data_dir, "refund", "total")
    seller_files_df = sales.clean_sales(orders_df.select("source_file").distinct())
    return columns(
        snapshots.restatements(
            snapshots.sale_copies(orders_df), seller_files_df, orders_df.count()
        ),
        """source_file row_index store run_id previous_run order_id sale_month old_status new_status old_total
        new_total refund_change payout_change""",
    )


def approx_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct order and SKU counts and revenue percentiles per currency and month."""
    orders_df = _load_order_rows(spark, data_dir, "revenue")
    return columns(
        order_profile(
            snapshots.newest_sales(snapshots.sale_copies(orders_df), orders_df)
        ),
        "currency sale_month row_count orders skus revenue_p50 revenue_p90 revenue_p99",
    )


def after_sales_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent sale is cancelled, returned or disputed."""
    orders_df = _load_order_rows(spark, data_dir, "ad_sale")
    latest_sales_df = snapshots.newest_sales(
        snapshots.sale_copies(orders_df), orders_df
    )
    scores = risk.predict_after_sales(latest_sales_df, new_scratch_path(spark, "risk"))
    return columns(
        scores.read(), "source_file row_index store order_id sku abnormal risk"
    )


def suggest_fee_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a bucket for every billed fee name and write unregistered names to a review list."""
    tables = ParquetTables(spark, data_dir)
    suggestions_df = fee_buckets.review_fee_names(
        tables["charge_rows"], tables.glossary, new_scratch_path(spark, "fee-names")
    )
    return columns(
        suggestions_df, "detail charges known_bucket suggested_bucket confidence"
    )
