"""Tests that ranks, running aggregates and lookup joins are exact under data skew and split hot keys across tasks."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from tallyhawk.operators import ordering
from tallyhawk.operators.joins import join_lookup, prefilter_by_keys
from tallyhawk.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    materialize_if_large,
    repartition_if_small,
)
from tallyhawk.operators.slicing import MAX_SLICES, SLICE, plan_slices
from tallyhawk.session import ROWS_PER_TASK_SETTING, overridden
from tallyhawk.sources.scratch import materialize
from tests.support import assert_same_rows, get_physical_plan, collect_records, table

ROWS_PER_TASK = 1_000


@pytest.fixture
def skewed(spark):
    """Yield a 60,000-row DataFrame in which a third of the rows share the same key and value."""
    with overridden(spark, {ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK)}):
        yield spark.range(60_000, numPartitions=8).selectExpr(
            "id",
            "if(id % 3 = 0, 'hot', string(id % 5000)) AS key",
            "if(id % 3 = 0, 0.5D, sin(id)) AS value",
        )


def test_running_aggregates_match_python_reference(spark, any_scale):
    rng = random.Random(3)
    keys = (rng.choice(["hot", "hot", "", str(i % 9)]) for i in range(600))
    rows = [
        {"id": i, "key": key, "value": rng.choice([None, 1, 1, rng.randrange(50)])}
        for i, key in enumerate(keys)
    ]
    df = table(spark, {"id": "int", "key": "string", "value": "int"}, rows)
    slicing = plan_slices(df, ["key"], [expr("-id")])
    aggregates = {
        "sum": ordering.running_sum("id"),
        "peak": ordering.running_max("value"),
    }
    actual_df = ordering.add_running_aggregates(df, slicing, aggregates)

    def compute_aggregates(group, suffix=""):
        max_value = max(
            (row["value"] for row in group if row["value"] is not None), default=None
        )
        return {
            f"sum{suffix}": sum(row["id"] for row in group),
            f"peak{suffix}": max_value,
        }

    seen_by_key, expected = defaultdict(list), []
    for row in reversed(rows):
        seen_by_key[row["key"]].append(row)
        group_rows = [other for other in rows if other["key"] == row["key"]]
        expected.append(
            {
                **row,
                **compute_aggregates(seen_by_key[row["key"]]),
                **compute_aggregates(group_rows, "_total"),
            }
        )
    assert_same_rows(collect_records(actual_df), expected)


def test_only_hot_key_is_split_and_slice_sizes_are_bounded(skewed):
    slicing = plan_slices(skewed, ["key"], ["value", "id"])
    slice_sizes_df = slicing.assign(skewed).groupBy("key", SLICE).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 3 * ROWS_PER_TASK
    assert [
        row.key
        for row in slice_sizes_df.groupBy("key").count().filter("count > 1").collect()
    ] == ["hot"]
    assert skewed.filter(slicing.is_split()).count() == 20_000


def test_global_row_numbers_are_consecutive(skewed):
    numbered_df = ordering.number_rows(skewed, [], [expr("-id")], "position")
    assert numbered_df.filter("position != 60000 - id").count() == 0


def test_slice_planning_and_row_numbering_work_at_max_slices(spark, skewed):
    with overridden(spark, {ROWS_PER_TASK_SETTING: "1"}):
        slicing = plan_slices(skewed, [], ["id"])
    assert slicing.is_coarse and len(slicing.cuts) == MAX_SLICES - 1
    numbered_df = ordering.add_running_aggregates(
        skewed, slicing, {"position": ordering.running_sum(lit(1))}
    )
    assert numbered_df.filter("position != id + 1").count() == 0


def test_top_n_limit_is_applied_before_shuffle(skewed):
    assert "Partial" in get_physical_plan(
        ordering.get_top_n_rows(skewed, ["key"], ["id"], 25)
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        ordering.get_top_n_rows(skewed, [], ["value"], 25)
    )


def test_top_n_is_exact_for_large_n(skewed):
    hot_key_df = ordering.get_top_n_rows(skewed, ["key"], ["id"], 5_000).filter(
        "key = 'hot'"
    )
    assert tuple(
        hot_key_df.selectExpr("count(*)", "count_if(id = 3 * (rank - 1))").first()
    ) == (5_000, 5_000)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_large_lookup_is_salted_not_broadcast(spark, skewed, how):
    lookup_df = spark.range(3_000).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS found"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(spark, settings):
        joined_df = join_lookup(skewed, lookup_df, ["key"], how, row_id="id")
        assert "Broadcast" not in get_physical_plan(joined_df)
        by_partition = joined_df.select(
            spark_partition_id().alias("task"), "key"
        ).groupBy("task")
        assert (
            max(
                row[1]
                for row in by_partition.agg(expr("count_if(key = 'hot')")).collect()
            )
            < 20_000 / 3
        )
        assert sorted(joined_df.collect()) == sorted(
            skewed.join(lookup_df, "key", how).collect()
        )


def test_aggregate_of_large_table_is_broadcast_after_materialization(spark, skewed):
    lookup_df = skewed.filter("key = 'hot'").groupBy("key").count()
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        assert not fits_broadcast(lookup_df)
        assert fits_broadcast(materialize_if_large(lookup_df))
        assert "BroadcastHashJoin" in get_physical_plan(
            join_lookup(skewed, lookup_df, ["key"], row_id="id")
        )


def test_prefilter_applies_only_for_small_key_sets(spark, skewed):
    assert prefilter_by_keys(skewed, spark.range(10), ["id"]).count() == 10
    assert prefilter_by_keys(skewed, spark.range(50_000), ["id"]) is skewed
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "50"}):
        assert prefilter_by_keys(skewed, spark.range(10), ["id"]) is skewed


def test_only_medium_sized_table_is_repartitioned(spark):
    has_shuffle = [
        "Exchange" in get_physical_plan(repartition_if_small(spark.range(n), "id"))
        for n in (100, 400_000, 10**10)
    ]
    assert has_shuffle == [False, spark.sparkContext.defaultParallelism > 1, False]


def test_table_that_is_small_only_when_compressed_is_not_broadcast(spark):
    def create_materialized_table(n_rows):
        return materialize(
            spark.range(n_rows).selectExpr(
                "id DIV 1024 AS task", "id % 1024 AS length", "id AS first"
            )
        )

    large_df = create_materialized_table(1_500_000)
    assert estimate_size_bytes(large_df) < 10 * 2**20
    assert not fits_broadcast(large_df) and fits_broadcast(
        create_materialized_table(500_000)
    )
