"""Tests for partitioning bounded-size groups across Spark tasks."""

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from tabpodium.llm.dataflow import tasks
from tests.support import collect_sorted_rows


def count_shuffles(df, capsys):
    df.explain()
    return capsys.readouterr().out.count("Exchange")


@pytest.mark.parametrize(("most_tasks", "groups_per_task"), [(100, 1), (4, 6)])
def test_distributes_groups_evenly_across_partitions(
    spark, monkeypatch, most_tasks, groups_per_task
):
    monkeypatch.setattr(tasks, "MOST_TASKS", most_tasks)
    partitioned_df = tasks.repartition_groups(
        spark.range(240).selectExpr("id % 24 AS key"), "key", 24
    )
    group_counts = (
        partitioned_df.groupBy(spark_partition_id())
        .agg(count_distinct("key"))
        .collect()
    )
    assert [count for _, count in group_counts] == [groups_per_task] * (
        24 // groups_per_task
    )


def test_groups_in_same_partition_are_processed_separately(spark, monkeypatch, capsys):
    monkeypatch.setattr(tasks, "MOST_TASKS", 2)
    df = spark.range(90).selectExpr("id % 9 - 2 AS key")
    sizes_df = tasks.map_groups(
        df,
        "key",
        5,
        lambda group: [group["key"][:1], [len(group)]],
        "key long, size long",
    )
    assert count_shuffles(sizes_df, capsys) == 1
    assert collect_sorted_rows(sizes_df) == [(key, 10) for key in range(-2, 7)]


def test_cogroup_shuffles_each_side_once(spark, capsys):
    left_df = spark.range(6).selectExpr("id % 3 - 1 AS key")
    right_df = spark.range(3).toDF("key")
    sizes_df = tasks.map_cogroups(
        left_df,
        right_df,
        "key",
        3,
        lambda a, b: [[len(a)], [len(b)]],
        "left long, right long",
    )
    assert count_shuffles(sizes_df, capsys) == 2
    assert collect_sorted_rows(sizes_df) == [(0, 1), (2, 0), (2, 1), (2, 1)]
