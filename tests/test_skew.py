"""Skewed groups produce the same results as regular groups and are distributed across tasks."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cuadre.operators.components import (
    connected_components,
    connected_components_by_contraction,
)
from cuadre.operators.packages import with_package_roles
from cuadre.operators.skew import (
    MAX_GROUP_ROWS,
    LargeGroupOperations,
    SmallGroupOperations,
    join_null_safe,
    transform_by_group_size,
    interval_join,
    left_join_salting_nulls,
)
from tests.support import settings, values

ROW_COUNT = 900
PARAMETRIZE_GROUP_STRATEGIES = pytest.mark.parametrize(
    "groups",
    [SmallGroupOperations(), LargeGroupOperations(4)],
    ids=["windows", "slices"],
)


def key_of(number: int) -> str | None:
    return "hot" if number % 3 else None if number % 2 else f"k{number % 50}"


def get_group_members(number: int) -> list[int]:
    return [other for other in range(ROW_COUNT) if key_of(other) == key_of(number)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        pa.table({"n": range(ROW_COUNT), "key": list(map(key_of, range(ROW_COUNT)))})
    ).repartition(3)


@PARAMETRIZE_GROUP_STRATEGIES
def test_assigns_row_numbers_within_group(rows, groups):
    numbered_df = groups.number(rows, ["key"], [F.desc("n")], "place")
    assert values(numbered_df, "place", "n") == [
        get_group_members(n)[::-1].index(n) + 1 for n in range(ROW_COUNT)
    ]


@PARAMETRIZE_GROUP_STRATEGIES
def test_adds_group_totals_to_each_row(rows, groups):
    assert values(groups.totals(rows, ["key"], added="sum(n)"), "added", "n") == [
        sum(get_group_members(n)) for n in range(ROW_COUNT)
    ]


@PARAMETRIZE_GROUP_STRATEGIES
def test_previous_returns_lagged_value_within_group(rows, groups):
    expected = [
        max((other for other in get_group_members(n) if other < n), default=None)
        for n in range(ROW_COUNT)
    ]
    assert (
        values(groups.previous(rows, ["key"], ["n"], "n", "before"), "before", "n")
        == expected
    )


@PARAMETRIZE_GROUP_STRATEGIES
def test_repeat_emits_one_row_per_step(rows, groups):
    expected = [(n, step) for n in range(12) for step in range(n + 1)]
    assert (
        values(groups.repeat(rows.filter("n < 12"), "n", "step"), "n step") == expected
    )


@PARAMETRIZE_GROUP_STRATEGIES
def test_claim_returns_max_over_covering_intervals(spark, groups):
    rng = Random(1)
    lower_bounds = {
        n: rng.choice([None, None, n, max(n - 3, 1), rng.randint(1, n)])
        for n in range(1, 200)
    }
    intervals_df = spark.createDataFrame(
        pa.table(
            {
                "key": ["k"] * 199,
                "place": list(lower_bounds),
                "low": list(lower_bounds.values()),
            }
        )
    )
    expected = [
        max(
            (-high for high, low in lower_bounds.items() if low and low <= n <= high),
            default=None,
        )
        for n in lower_bounds
    ]
    assert (
        values(
            groups.claim(intervals_df, ["key"], "low", "-place", "owner"),
            "owner",
            "place",
        )
        == expected
    )


@pytest.mark.parametrize(
    "groups",
    [SmallGroupOperations(), LargeGroupOperations(300)],
    ids=["windows", "slices"],
)
def test_with_claims_adds_rows_with_null_payload_columns(spark, groups):
    rng = Random(2)
    lower_bounds = {
        n: rng.choice([None, None, n, max(n - 3, 1), rng.randint(1, n)])
        for n in range(1, 200)
    }
    intervals_df = spark.createDataFrame(
        pa.table(
            {
                "key": ["k"] * 199,
                "place": list(lower_bounds),
                "low": list(lower_bounds.values()),
            }
        )
    )
    wide_df = intervals_df.selectExpr("*", "'wide' AS more")
    result_df = groups.with_claims(
        wide_df, ["key"], "low", "place", "nvl2(low, NULL, -place)"
    )
    expected_claims = [
        (high, n, -n, None)
        for high, low in lower_bounds.items()
        if low
        for n in range(low, high)
        if not lower_bounds[n]
    ]
    assert (
        values(result_df.filter("claimant IS NOT NULL"), "claimant place claimed more")
        == expected_claims
    )
    assert values(
        result_df.filter("claimant IS NULL AND more = 'wide'"), "place low"
    ) == list(lower_bounds.items())


def test_interval_join_distributes_matches_on_few_points_across_partitions(spark):
    intervals_df = spark.range(4000).selectExpr(
        "'k' AS key", "id", "0L AS low", "30L AS high"
    )
    points_df = spark.range(25).selectExpr("'k' AS key", "id AS place")
    partition_sizes = values(
        interval_join(intervals_df, points_df, ["key"], 5000)
        .groupBy(F.spark_partition_id())
        .count(),
        "count",
    )
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 30_000


@pytest.mark.parametrize(
    "groups",
    [SmallGroupOperations(), LargeGroupOperations(500)],
    ids=["windows", "slices"],
)
def test_overlapping_package_parents_scale_near_linearly(spark, groups, monkeypatch):
    row_counts, original_repeat = [], groups.repeat
    monkeypatch.setattr(
        groups,
        "repeat",
        lambda *args: row_counts.append(original_repeat(*args).count())
        or original_repeat(*args),
    )
    sales_df = spark.range(4000).selectExpr(
        "'f' AS source_file",
        "id AS row_index",
        "string(id) AS order_id",
        "'Paquete de 2000 productos' AS status",
    )
    roles_df = with_package_roles(sales_df, groups)
    assert values(roles_df, "parent_row", "row_index") == [*range(2000), *[1999] * 2000]
    assert sum(row_counts) < 13 * 4000


def test_single_hot_key_is_distributed_across_partitions(spark):
    single_key_df = spark.range(0, 50_000, 1, 4).selectExpr(
        "'hot' AS key", "md5(string(id)) AS n"
    )
    groups = LargeGroupOperations(4)
    # To simulate a large group, it must exceed what a single task reads from files or a shuffle.
    partition_size_conf = {
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
    }
    with settings(spark, partition_size_conf):
        numbered_df = groups.number(single_key_df, ["key"], ["n"], "figure")
        for result_df in (
            numbered_df,
            groups.totals(single_key_df, ["key"], figure="count(*)"),
        ):
            partition_stats = (
                result_df.groupBy(F.spark_partition_id())
                .agg(F.count("figure"), F.max("figure"))
                .collect()
            )
            assert max(stats[2] for stats in partition_stats) == 50_000
            assert max(stats[1] for stats in partition_stats) < 15_000


def test_only_oversized_groups_use_large_group_strategy(spark, rows):
    def with_strategy_name(df, groups):
        return df.withColumn("way", F.lit(type(groups).__name__))

    with settings(spark, {MAX_GROUP_ROWS: 100}):
        result_df = transform_by_group_size(rows, ["key"], with_strategy_name)
    assert result_df.count() == ROW_COUNT
    assert values(
        result_df.filter("way = 'LargeGroups'").select("key").distinct(), "key"
    ) == [None, "hot"]


def test_join_with_aggregate_uses_skew_join(spark):
    skewed_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "IF(id % 3 > 0, 'hot', string(id)) AS key", "md5(string(id)) AS n"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_null_safe(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_null_join_keys_are_salted_and_stay_unmatched(spark):
    left_df = spark.range(8000).selectExpr(
        "'s' AS store", "id AS row_index", "IF(id = 1, '7', NULL) AS key"
    )
    lookup_df = spark.sql("SELECT 's' AS store, '7' AS key, 1 AS fact")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = left_join_salting_nulls(
            left_df,
            lookup_df.union(lookup_df.selectExpr("store", "'8'", "2")),
            ["store"],
            "key",
        )
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("fact"))
            .collect()
        )
    assert (
        max(stats[1] for stats in partition_stats) < 1500
        and sum(stats[2] for stats in partition_stats) == 1
    )


@pytest.mark.parametrize("limit", [10, 1000], ids=["contracted", "in one task"])
def test_connected_components_match_python_reference(spark, limit):
    rng = Random(3)
    chain = [(f"c{n}", f"c{n + 1}") for n in range(150)]
    star = [("hub", f"s{n}") for n in range(100)]
    random_edges = [
        (f"t{rng.randrange(120)}", f"t{rng.randrange(120)}") for _ in range(70)
    ]
    edges = [("one", a, b) for a, b in chain + star + random_edges if a != b] + [
        ("two", "c0", "hub")
    ]
    component_by_node: dict[tuple, frozenset] = {}
    for scope, a, b in edges:
        merged = component_by_node.get(
            (scope, a), frozenset([(scope, a)])
        ) | component_by_node.get((scope, b), frozenset([(scope, b)]))
        component_by_node.update(dict.fromkeys(merged, merged))

    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), ["scope", "node", "neighbour"])
    )
    with settings(spark, {MAX_GROUP_ROWS: limit}):
        components_df = connected_components(edges_df, ["scope"])
    expected = sorted(
        (*node, min(component)[1]) for node, component in component_by_node.items()
    )
    assert values(components_df, "scope node component") == expected


def test_multi_partition_graph_is_contracted_in_multiple_passes(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(-1, n) for n in range(1000, 1200)]
    edges = [*chain, *star, *star, (2000, 2001), (3000, 3000)]
    with settings(
        spark, {MAX_GROUP_ROWS: 20, "spark.sql.execution.arrow.maxRecordsPerBatch": 20}
    ):
        components_df = connected_components_by_contraction(
            spark.createDataFrame(edges, "node int, neighbour long").repartition(7)
        )
        grouped_df = components_df.groupBy("component").agg(
            F.sort_array(F.collect_list("node")).alias("nodes")
        )
        assert values(grouped_df, "nodes") == [
            [-1, *range(1000, 1200)],
            list(range(301)),
            [2000, 2001],
            [3000],
        ]
