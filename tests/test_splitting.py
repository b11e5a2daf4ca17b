"""Tests that splits preserve all rows, match their target proportions and are deterministic."""

from collections import Counter
from hashlib import md5
from math import nan, sqrt

import pytest

from tabpodium import Split
from tabpodium.jobs.features import split_random
from tabpodium.operators import splitting
from tabpodium.sources.tables import read_table
from tests.support import collect_sorted_rows, to_pandas


def assert_proportion_close(mask, expected):
    assert abs(mask.mean() - expected) <= 5 * sqrt(
        expected * (1 - expected) / len(mask)
    )


def test_keyed_split_is_reproducible_outside_spark(table):
    def compute_expected_assignment(key):
        key_hash = int(md5(f"42|{key}".encode()).hexdigest()[:8], 16)
        return (
            (key, "train", key_hash // 100 % 4)
            if key_hash % 100 < 70
            else (key, "test", None)
        )

    keys = [-(2**63), *range(-5, 40), 2**63 - 1]
    assigned_df = Split(key="id").assign(table([(key,) for key in keys], "id bigint"))
    assert collect_sorted_rows(assigned_df) == [
        compute_expected_assignment(key) for key in keys
    ]


def test_duplicate_rows_are_assigned_independently(table, monkeypatch):
    monkeypatch.setattr(splitting, "COPIES_PER_TASK", 64)
    rows = (
        [("hot", None)] * 1000
        + [(None, None)] * 64
        + [("odd", nan), ("odd", nan), ("", 1.0)]
    )
    assigned_pdf = to_pandas(Split().assign(table(rows, "text string, number double")))
    assert Counter(assigned_pdf.text) == Counter(text for text, _ in rows)
    assert_proportion_close(
        assigned_pdf[assigned_pdf.text == "hot"].side == "train", 0.7
    )


def test_split_depends_on_seed_but_not_partitioning(table):
    df = table([(n % 150,) for n in range(200)], "number int")
    baseline = collect_sorted_rows(Split(seed=1).assign(df))
    assert collect_sorted_rows(Split(seed=1).assign(df.repartition(5))) == baseline
    assert collect_sorted_rows(Split(seed=2).assign(df)) != baseline


def test_random_split_writes_partitions_in_expected_proportions(spark, tables, folder):
    assigned_df = split_random(spark, tables, folder)
    source_df = read_table(spark, tables, "questionnaires").select(
        "response_id", "verdict"
    )
    assert collect_sorted_rows(assigned_df.drop("side", "fold")) == collect_sorted_rows(
        source_df
    )
    pdf = to_pandas(assigned_df)
    is_train = pdf.side == "train"
    assert (pdf.fold.notna() == is_train).all()
    assert spark.read.parquet(f"{folder}/side=train").count() == is_train.sum()
    for group_key in (pdf.verdict, pdf.response_id > pdf.response_id.median()):
        for _, group_is_train in is_train.groupby(group_key):
            assert_proportion_close(group_is_train, 0.7)
    for fold in range(4):
        assert_proportion_close(pdf.fold[is_train] == fold, 0.25)


def test_split_rejects_conflicting_column_name(table):
    with pytest.raises(ValueError, match="rename"):
        Split().assign(table([("port",)], "Side string"))
