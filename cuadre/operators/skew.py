"""Group operations that handle data skew, where one file, store or key accounts for a large share of all rows.

Many accounting rules need a row's position in its file or an aggregate over its package. A window function
does that in one shuffle, but sends a whole group to one task. :func:`transform_by_group_size` therefore
counts the groups first. Those within the size limit use window functions (:class:`SmallGroupOperations`);
the rest use range partitioning, partial aggregates and joins (:class:`LargeGroupOperations`). The accounting
rules are written once, against :class:`GroupOperations`, and return the same rows with either implementation.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.sql import exprs, aliased_columns, only
from cuadre.scratch import materialize

# Session config: the maximum number of rows from one group that a single task may process.
MAX_GROUP_ROWS = "spark.cuadre.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

# Session config: the target number of rows per task for small groups. A task buffers its rows once per window.
TASK_ROWS = "spark.cuadre.taskRows"
DEFAULT_TASK_ROWS = 100_000

# Bin size, in positions, that the interval join uses to match ranges to points.
_JOIN_BLOCK_SIZE = 32
_TASKS_PER_CORE = 8

Keys = Sequence[str]
Order = Sequence[str | Column]


def max_group_rows(spark: SparkSession) -> int:
    """Return the session's limit on the number of rows from one group in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def repartition_by_row_count(rows: DataFrame, keys: Keys, row_count: int) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with the row count.

    Spark sizes partitions by compressed bytes and caps their number, so it does not bound the rows a task has to sort.
    """
    spark = rows.sparkSession
    num_tasks = -(-row_count // int(spark.conf.get(TASK_ROWS, str(DEFAULT_TASK_ROWS))))
    return (
        rows.repartition(num_tasks, *keys)
        if num_tasks > spark.sparkContext.defaultParallelism
        else rows.repartition(*keys)
    )


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table with one row per sale, charge or payment.

    Spark estimates size from compressed files, and would broadcast a table that expands to hundreds of MB via the driver.
    """
    return df.hint("merge")


def join_null_safe(
    rows: DataFrame, lookup: DataFrame, keys: Keys, how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table with at most one row per key. Null keys match each other.

    The null-safe condition also gives each side its own shuffle, even when ``lookup`` was just grouped
    by the same keys. Adaptive query execution needs that plan shape to split a skewed partition.
    """
    aliases = {key: f"_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in aliases.items()
    )
    return rows.join(
        lookup.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())


def filter_by_keys(rows: DataFrame, key_source: DataFrame, keys: Keys) -> DataFrame:
    """Keep the rows whose keys appear in ``key_source``. Use before grouping when only a few groups are looked up."""
    return join_null_safe(
        rows, force_shuffle_join(key_source.select(*keys).distinct()), keys, "left_semi"
    )


def left_join_salting_nulls(
    rows: DataFrame, lookup: DataFrame, scope: Keys, key: str
) -> DataFrame:
    """Left-join indexed rows to a lookup table on the ``scope`` columns and a string key. Null keys never match.

    Null keys can be common, so they are salted with ``row_index`` to keep them from being shuffled to a single task.
    """
    aliases = {name: f"_{name}" for name in (*scope, key)}
    scope_condition = " AND ".join(f"{name} <=> _{name}" for name in scope)
    key_condition = f"coalesce({key}, string(row_index)) = _{key} AND {key} IS NOT NULL"
    joined = rows.join(
        lookup.withColumnsRenamed(aliases),
        F.expr(f"{scope_condition} AND {key_condition}"),
        "left",
    )
    return joined.drop(*aliases.values())


def _blocks(first: str, last: str) -> str:
    """Return SQL that splits an integer range into aligned blocks, at most two per power-of-two ``block_size``."""
    low = f"shiftright({first} - 1, k) + 1"
    high = f"shiftright({last} + 1, k)"
    block_template = (
        "named_struct('block_start', shiftleft({}, k), 'block_size', shiftleft(1L, k))"
    )
    boundary_blocks = (
        f"IF({low} < {high} AND ({bound}) % 2 = 1, {block_template.format(block_index)}, NULL)"
        for bound, block_index in ((low, low), (high, f"{high} - 1"))
    )
    exponents = f"sequence(0, length(bin({last} - ({first}) + 1)) - 1)"
    return f"array_compact(flatten(transform({exponents}, k -> array({', '.join(boundary_blocks)}))))"


class GroupOperations(ABC):
    """Operations on rows grouped by key. An ``order`` must have no ties within a group."""

    @abstractmethod
    def gather(self, rows: DataFrame, keys: Keys) -> DataFrame:
        """Repartition, where useful, ahead of several operations whose grouping keys all start with ``keys``."""

    @abstractmethod
    def totals(self, rows: DataFrame, keys: Keys, **aggregates: str) -> DataFrame:
        """Add group-level aggregates to every row. Each expression must be a single aggregate call."""

    @abstractmethod
    def number(self, rows: DataFrame, keys: Keys, order: Order, name: str) -> DataFrame:
        """Add a row number within each group, starting at 1."""

    @abstractmethod
    def previous(
        self, rows: DataFrame, keys: Keys, order: Order, value: str, name: str
    ) -> DataFrame:
        """Add the previous row's ``value`` (lag), or null for a group's first row."""

    @abstractmethod
    def repeat(self, rows: DataFrame, last: str, name: str) -> DataFrame:
        """Explode each row into one copy per integer from 0 through ``last``, which must be less than its group's size."""

    @abstractmethod
    def claim(
        self, rows: DataFrame, keys: Keys, first: str, value: str, name: str
    ) -> DataFrame:
        """Add the maximum ``value`` among the ranges that cover each row, or null if there are none.

        Rows are indexed by ``place``. A row with a non-null ``first`` covers the range from there through its own position.
        Ranges are split into aligned blocks and only each block's maximum is exploded, avoiding quadratic cost on overlaps.
        """

    @abstractmethod
    def with_claims(
        self, rows: DataFrame, keys: Keys, first: str, claimant: str, claimed: str
    ) -> DataFrame:
        """Append one narrow row per range match, for cases that need every match rather than just the maximum.

        A row with a non-null ``first`` matches each preceding row from that position on that has a ``claimed`` value.
        Appended rows hold only the keys, the matched ``place`` and value, and ``claimant``, which is null on original rows.
        """


class SmallGroupOperations(GroupOperations):
    """Window-based operations for groups known to fit in one task. ``row_count`` is their total row count, if known."""

    def __init__(self, row_count: int = 0):
        self._row_count = row_count

    def gather(self, rows: DataFrame, keys: Keys) -> DataFrame:
        return repartition_by_row_count(rows, keys, self._row_count)

    def totals(self, rows: DataFrame, keys: Keys, **aggregates: str) -> DataFrame:
        window = f"OVER (PARTITION BY {', '.join(keys)})"
        return rows.selectExpr(
            "*",
            *(
                f"{aggregate} {window} AS {name}"
                for name, aggregate in aggregates.items()
            ),
        )

    def number(self, rows: DataFrame, keys: Keys, order: Order, name: str) -> DataFrame:
        return rows.withColumn(
            name,
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order))
            .cast("bigint"),
        )

    def previous(
        self, rows: DataFrame, keys: Keys, order: Order, value: str, name: str
    ) -> DataFrame:
        return rows.withColumn(
            name, F.lag(F.expr(value)).over(Window.partitionBy(*keys).orderBy(*order))
        )

    def repeat(self, rows: DataFrame, last: str, name: str) -> DataFrame:
        return rows.selectExpr("*", f"explode(sequence(0L, {last})) AS {name}")

    def claim(
        self, rows: DataFrame, keys: Keys, first: str, value: str, name: str
    ) -> DataFrame:
        # Emit each original row plus one copy per block, so that all work stays within the existing partitions.
        blocks = rows.selectExpr(
            "*",
            f"inline(array_prepend(coalesce({_blocks(first, 'place')}, array()), NULL))",
        )
        with_block_max = self.totals(
            blocks, [*keys, "block_start", "block_size"], best=f"max({value})"
        )
        filtered = with_block_max.filter(f"block_size IS NULL OR {value} = best")
        exploded = self.repeat(filtered, "coalesce(block_size - 1, 0)", "step")
        exploded = exploded.withColumn(
            "place", F.expr("coalesce(block_start + step, place)")
        )
        with_position_max = self.totals(
            exploded,
            [*keys, "place"],
            **{name: "max(IF(block_size IS NULL, NULL, best))"},
        )
        return with_position_max.filter("block_size IS NULL").selectExpr(
            *rows.columns, name
        )

    def with_claims(
        self, rows: DataFrame, keys: Keys, first: str, claimant: str, claimed: str
    ) -> DataFrame:
        payload_exprs = {
            name: only(name, "step = 0")
            for name in rows.columns
            if name not in (*keys, "place")
        }
        match_exprs = {
            "claimant": only(claimant, "step > 0"),
            "offered": only(claimed, "step = 0"),
        }
        exploded = self.repeat(rows, f"coalesce(place - ({first}), 0)", "step")
        projected = exploded.select(
            *keys,
            *aliased_columns(**payload_exprs, **match_exprs, place="place - step"),
        )
        matched = self.totals(projected, [*keys, "place"], claimed="max(offered)")
        return matched.filter("claimant IS NULL OR claimed IS NOT NULL").drop("offered")


class LargeGroupOperations(GroupOperations):
    """Group operations that never send an entire oversized group to one task.

    Only row numbering materializes the full rows. Results that are joined back are narrow, and are materialized so that
    Spark knows their size: small ones are broadcast to avoid a shuffle, and large ones are shuffled with hot keys split.
    """

    def __init__(self, max_rows_per_task: int):
        self._task_rows = max(max_rows_per_task, 1)

    def gather(self, rows: DataFrame, keys: Keys) -> DataFrame:
        return rows

    def totals(self, rows: DataFrame, keys: Keys, **aggregates: str) -> DataFrame:
        # Groups within an oversized scope, such as packages and orders, are usually small enough for window functions.
        if rows.groupBy(*keys).count().filter(f"count > {self._task_rows}").isEmpty():
            return SmallGroupOperations().totals(rows, keys, **aggregates)
        return join_null_safe(
            rows,
            materialize(rows.groupBy(*keys).agg(*aliased_columns(**aggregates))),
            keys,
        )

    def number(self, rows: DataFrame, keys: Keys, order: Order, name: str) -> DataFrame:
        ordered = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
            *keys, *order
        )
        # Range boundaries are sampled, so materialize the partitions before anything depends on them.
        df = materialize(
            ordered.withColumns(
                exprs(
                    slice="spark_partition_id()", serial="monotonically_increasing_id()"
                )
            )
        )
        slice_keys = [*keys, "slice"]
        slice_stats = df.groupBy(*slice_keys).agg(
            *aliased_columns(piece_rows="count(*)", first_serial="min(serial)")
        )
        preceding_row_count = f"sum(piece_rows) OVER (PARTITION BY {', '.join(keys)} ORDER BY slice) - piece_rows"
        offsets = materialize(
            slice_stats.select(
                *slice_keys,
                *aliased_columns(shift=f"{preceding_row_count} + 1 - first_serial"),
            )
        )
        return (
            join_null_safe(df, offsets, slice_keys)
            .withColumn(name, F.expr("serial + shift"))
            .drop("slice", "serial", "shift")
        )

    def previous(
        self, rows: DataFrame, keys: Keys, order: Order, value: str, name: str
    ) -> DataFrame:
        numbered = materialize(self.number(rows, keys, order, "turn"))
        lagged = numbered.selectExpr(*keys, "turn + 1 AS turn", f"{value} AS {name}")
        return join_null_safe(numbered, lagged, [*keys, "turn"]).drop("turn")

    def repeat(self, rows: DataFrame, last: str, name: str) -> DataFrame:
        chunks = rows.selectExpr(
            "*", f"explode(sequence(0L, {last}, {self._task_rows}L)) AS stretch"
        )
        chunk_indices = (
            f"sequence(stretch, least(stretch + {self._task_rows - 1}, {last}))"
        )
        return (
            chunks.hint("rebalance")
            .selectExpr("*", f"explode({chunk_indices}) AS {name}")
            .drop("stretch")
        )

    def claim(
        self, rows: DataFrame, keys: Keys, first: str, value: str, name: str
    ) -> DataFrame:
        max_agg = aliased_columns(**{name: f"max({name})"})
        blocks = rows.selectExpr(
            *keys, f"{value} AS {name}", f"inline({_blocks(first, 'place')})"
        )
        max_by_block = blocks.groupBy(*keys, "block_start", "block_size").agg(*max_agg)
        exploded = self.repeat(max_by_block, "block_size - 1", "step")
        max_by_position = exploded.groupBy(
            *keys, *aliased_columns(place="block_start + step")
        ).agg(*max_agg)
        return join_null_safe(rows, materialize(max_by_position), [*keys, "place"])

    def with_claims(
        self, rows: DataFrame, keys: Keys, first: str, claimant: str, claimed: str
    ) -> DataFrame:
        ranges = rows.select(
            *keys, *aliased_columns(claimant=claimant, low=first, high="place - 1")
        ).filter("low <= high")
        points = rows.select(*keys, "place", *aliased_columns(claimed=claimed)).filter(
            "claimed IS NOT NULL"
        )
        matches = interval_join(ranges, points, keys, self._task_rows).drop(
            "low", "high"
        )
        return rows.unionByName(materialize(matches), allowMissingColumns=True)


def interval_join(
    ranges: DataFrame, points: DataFrame, keys: Keys, task_pairs: int
) -> DataFrame:
    """Join ranges to points on equal, non-null keys where ``place`` is between ``low`` and ``high``.

    Both sides are binned into blocks by position, and the candidate pairs in each block are counted first. A block with more
    than ``task_pairs`` is salted: its ranges are hashed across enough buckets, and its few points are replicated to each.
    """
    block_keys = [*keys, "block"]
    ranges = ranges.selectExpr(
        "*",
        f"explode(sequence(low DIV {_JOIN_BLOCK_SIZE}, high DIV {_JOIN_BLOCK_SIZE})) AS block",
    )
    points = points.selectExpr("*", f"place DIV {_JOIN_BLOCK_SIZE} AS block")
    combined = ranges.selectExpr(*block_keys, "true AS is_range").union(
        points.selectExpr(*block_keys, "false")
    )
    loads = combined.groupBy(*block_keys).agg(
        *aliased_columns(
            load=f"count_if(is_range) * count_if(NOT is_range) / {task_pairs}"
        )
    )
    loads = materialize(loads.filter("load > 0"))
    required_tasks = loads.selectExpr("ceil(sum(load))").first()[0] or 1
    num_tasks = min(
        required_tasks,
        _TASKS_PER_CORE * ranges.sparkSession.sparkContext.defaultParallelism,
    )

    def salt_and_repartition(df: DataFrame, salt_expr: str) -> DataFrame:
        salted = join_null_safe(df, loads, block_keys, "inner").selectExpr(
            *df.columns, f"{salt_expr} AS share"
        )
        return salted.repartition(num_tasks, *block_keys, "share")

    ranges = salt_and_repartition(
        ranges, f"pmod(xxhash64({', '.join(ranges.columns)}), ceil(load))"
    )
    points = salt_and_repartition(points, "explode(sequence(0L, ceil(load) - 1))")
    return (
        ranges.join(points, [*block_keys, "share"])
        .filter("place BETWEEN low AND high")
        .drop("block", "share")
    )


def transform_by_group_size(
    rows: DataFrame,
    scope: Keys,
    transform: Callable[[DataFrame, GroupOperations], DataFrame],
    census: DataFrame | None = None,
    weight: str = "1",
    row_count: int = 0,
) -> DataFrame:
    """Apply a transform that treats each ``scope`` key independently, choosing the group operations by that key's size.

    Pass ``census`` to estimate sizes from it when ``rows`` is expensive to compute. For each scope key, its row count
    (weighted by ``weight``) must be at least the size of the largest group that the transform creates.
    If it is much smaller than ``rows``, pass their ``row_count`` so that the number of tasks scales with that instead.
    """
    limit = max_group_rows(rows.sparkSession)
    sizes = (
        (rows if census is None else census)
        .groupBy(*scope)
        .agg(*aliased_columns(size=f"sum({weight})"))
    )
    hot_key_count, small_row_count = sizes.selectExpr(
        f"count_if(size > {limit})", f"sum(IF(size > {limit}, 0, size))"
    ).first()
    small_group_ops = SmallGroupOperations(row_count or int(small_row_count or 0))
    if not hot_key_count:
        return transform(rows, small_group_ops)
    hot_keys = materialize(sizes.filter(f"size > {limit}").drop("size"))
    if census is not None:
        rows = materialize(rows)
    small_group_result = transform(
        join_null_safe(rows, hot_keys, scope, "left_anti"), small_group_ops
    )
    large_group_result = transform(
        join_null_safe(rows, hot_keys, scope, "left_semi"), LargeGroupOperations(limit)
    )
    return small_group_result.unionByName(large_group_result)
