"""Approximate profiling of the full sales dataset using fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.sql import exprs, aliased_columns, only

# A HyperLogLog sketch with 2**15 buckets has a standard error of about 0.6%.
SKETCH_BITS = 15
PERCENTILES = (50, 90, 99)


def order_profile(sales: DataFrame) -> DataFrame:
    """Estimate distinct order and SKU counts and revenue percentiles per currency, by month and over ``all`` months."""

    def approx_distinct_expr(column: str) -> str:
        store_scoped_hash = only(f"xxhash64(store, {column})", f"{column} IS NOT NULL")
        return (
            f"hll_sketch_estimate(hll_sketch_agg({store_scoped_hash}, {SKETCH_BITS}))"
        )

    quantiles = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    return (
        sales.filter("currency IS NOT NULL AND sale_month IS NOT NULL")
        .withColumn("sale_month", F.expr("explode(array(sale_month, 'all'))"))
        .groupBy("currency", "sale_month")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                orders=approx_distinct_expr("order_id"),
                skus=approx_distinct_expr("sku"),
                revenues=f"percentile_approx(revenue, array({quantiles}))",
            )
        )
        .withColumns(
            exprs(
                **{
                    f"revenue_p{percentile}": f"revenues[{i}]"
                    for i, percentile in enumerate(PERCENTILES)
                }
            )
        )
        .drop("revenues")
    )
