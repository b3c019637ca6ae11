"""Tests that the shared DataFrame helpers match naive implementations, including on skewed keys."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from flightlab.llm.components import connected_components
from flightlab.llm.tables import (
    RangePartitionedOrder,
    salted_left_join,
    deduplicate_by_id,
)
from flightlab.sources.tables import create_local_df
from tests.llm.support import reference_connected_components
from tests.support import collect_sorted_rows


def test_deduplicate_keeps_one_row_per_id(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    df = create_local_df(spark, rows, "doc_id long, text string")
    assert collect_sorted_rows(deduplicate_by_id(df)) == [(1, "b"), (2, None)]


def test_salted_join_spreads_hot_key_across_partitions(spread_out):
    skewed_df = spread_out.range(4_000).withColumn("key", F.expr("if(id < 10, id, 0)"))
    lookup_df = spread_out.range(5).selectExpr("id AS key", "id * 2 AS value")
    result = (
        salted_left_join(skewed_df, lookup_df, ["key"], "id")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (
        len(result) == 4_000
        and result.value.sum() == 20
        and result.value.isna().sum() == 5
    )
    assert result.task.value_counts().max() < 1_000


def test_running_sums_accumulate_across_range_partitions(spread_out):
    order = RangePartitionedOrder(
        spread_out.range(300).withColumn("key", F.expr("id % 50 = 0")), ["key"], ["id"]
    )
    assert order.rows.where("NOT key").select("_range").distinct().count() > 4
    totals_by_id = dict(
        collect_sorted_rows(
            order.running_sums(order.rows, {"total": F.col("id")}), "id", "total"
        )
    )
    for key in (True, False):
        ids = [n for n in range(300) if (n % 50 == 0) == key]
        assert [totals_by_id[n] for n in ids] == list(accumulate(ids))


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_of_path_star_and_random_edges(spark, links_per_task):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(-100, 50)] + [
        (1_500, n) for n in range(1_000, 1_060)
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)] * 2
    result_df = connected_components(
        create_local_df(spark, edges, "a long, b long"), links_per_task
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(result_df) == sorted(expected.items())
