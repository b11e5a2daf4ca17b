"""Tests for frequency-ordered category indices across all encoding strategies."""

from collections import Counter

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import spark_partition_id

from tabpodium.operators import vocabulary as vocabulary_module
from tabpodium.operators.vocabulary import Vocabulary
from tabpodium.sources.tables import write_table
from tests.support import get_physical_plan, collect_sorted_rows, session_settings

SCHEMA = "id int, name string, `home.port` string"
LONG_TEXT = "a long remark " * 50
EDGE_CASE_TEXTS = ["", " ", "0", None, "it's \\", "${port}", "Ａ", "🚢"]
EDGE_CASE_TEXTS += [LONG_TEXT + "1", LONG_TEXT + "2"]
# Disable partition coalescing and automatic broadcast joins so small tables behave like large ones.
LARGE_TABLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
LIMITS_BY_STRATEGY = {
    "listed": {},
    "broadcast": {"LISTED_CATEGORIES": 0},
    "wide": {"LISTED_CATEGORIES": 0, "BROADCAST_ENTRIES": 0, "HOT_VALUES": 20},
}


def generate_skewed_people(hot_name, count=600):
    """Generate skewed rows where about a third share `hot_name`.

    The numeric names check that values are not confused with partition IDs.
    """
    names = [
        hot_name if n % 3 == 0 else str(n % 250) for n in range(count)
    ] + EDGE_CASE_TEXTS
    return [(n, name, EDGE_CASE_TEXTS[n % 8]) for n, name in enumerate(names)]


def compute_expected_indices(train_rows, rows):
    def build_indexer(col_idx):
        counts = Counter(
            "0" if row[col_idx] is None else row[col_idx] for row in train_rows
        )
        ranks = {
            text: n
            for n, text in enumerate(sorted(counts, key=lambda t: (-counts[t], t)))
        }
        return lambda text: ranks.get("0" if text is None else text, len(ranks))

    encode_name = build_indexer(1)
    encode_port = build_indexer(2)
    return [(row[0], encode_name(row[1]), encode_port(row[2])) for row in rows]


def set_limits(monkeypatch, strategy):
    for name, value in LIMITS_BY_STRATEGY[strategy].items():
        monkeypatch.setattr(vocabulary_module, name, value)


def test_indices_match_mllib_string_indexer(table, folder):
    df = table([(text,) for text in ["b", "a", "c", "c", "", "10", "9"]], "text string")
    labels = StringIndexer(inputCol="text", outputCol="index").fit(df).labels
    entries_df = Vocabulary.fit(df, folder).entries.select("category_index", "category")
    assert collect_sorted_rows(entries_df) == list(enumerate(labels))


@pytest.mark.parametrize("way", LIMITS_BY_STRATEGY)
def test_all_encoding_strategies_return_frequency_ranks(
    spark, table, folder, monkeypatch, way
):
    set_limits(monkeypatch, way)
    train_rows = generate_skewed_people("Common")
    new_rows = generate_skewed_people("Never seen") + [(999, LONG_TEXT + "3", "new")]
    with session_settings(spark, LARGE_TABLE_CONF):
        vocabulary = Vocabulary.fit(table(train_rows, SCHEMA).drop("id"), folder)
        encoded_df = vocabulary.encode(table(train_rows, SCHEMA), as_fitted=True)
        assert collect_sorted_rows(encoded_df) == compute_expected_indices(
            train_rows, train_rows
        )
        encoded_df = Vocabulary.load(spark, folder).encode(table(new_rows, SCHEMA))
        assert collect_sorted_rows(encoded_df) == compute_expected_indices(
            train_rows, new_rows
        )


@pytest.mark.parametrize("hot_name", ["Common", "Never seen"])
def test_hot_key_spans_multiple_partitions(
    spark, table, folder, monkeypatch, capsys, hot_name
):
    set_limits(monkeypatch, "wide")
    df = (
        table(generate_skewed_people(hot_name), SCHEMA)
        .selectExpr("name", "name AS text")
        .repartition(8)
    )
    with session_settings(
        spark, {**LARGE_TABLE_CONF, "spark.sql.files.maxPartitionBytes": "4m"}
    ):
        vocabulary = Vocabulary.fit(
            table(generate_skewed_people("Common"), SCHEMA).select("name"), folder
        )
        df = write_table(df, f"{folder}/rows")
        encoded_df = vocabulary.encode(df, as_fitted=hot_name == "Common")
        assert "SortMergeJoin" in get_physical_plan(encoded_df, capsys)
        rows_with_partition = encoded_df.select(
            "*", spark_partition_id().alias("task")
        ).collect()
    assert len({row.task for row in rows_with_partition if row.text == hot_name}) >= 3


def test_high_cardinality_columns_are_not_collected_to_driver(table, folder):
    vocabulary = Vocabulary.fit(
        table(generate_skewed_people("Common"), SCHEMA).drop("id"), folder
    )
    assert list(vocabulary.listed) == ["home.port"]
