"""Test the pipeline on a corpus containing rows that each stage should filter out."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.samples import assert_valid_packing, make_prose
from tests.support import collect_sorted_rows

SCHEMA = "text string, doc_id long, lang string"
ITEM = make_prose("item", 25)
LONG = make_prose("long", 9000)
CLEAN_ROWS = [
    (make_prose(n, 80, language), n, language)
    for n, language in enumerate(["aa", "bb"] * 10)
]
DIRTY_ROWS = [
    (None, 100, "aa"),
    ("12 34 !!", 101, "aa"),
    (CLEAN_ROWS[0][0], 102, None),
    CLEAN_ROWS[1],
    (make_prose("nameless", 80), None, "aa"),
    (LONG, 103, "aa"),
    (f"{LONG} kalo", 104, "aa"),
    (f"{make_prose('leak', 80)} {ITEM}", 105, "aa"),
]


@pytest.fixture
def run_on(spark, table, tmp_path, folder):
    def run_pipeline(rows):
        docs_df = table(rows, SCHEMA).withColumns(
            dict.fromkeys(["kept", "row", "a.b"], lit(0))
        )
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        table([(1, ITEM)], "item_id long, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return docs_df, corpus_pipeline.run(spark, str(tmp_path), folder).collect()

    return run_pipeline


def test_each_stage_drops_only_expected_rows(spark, run_on, folder):
    docs_df, packed_rows = run_on(CLEAN_ROWS + DIRTY_ROWS)
    expected_rows = set(collect_sorted_rows(docs_df))
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, {0, None}, {104}, {105}]
    ):
        expected_rows = {row for row in expected_rows if row[1] not in dropped_ids}
        stage_df = spark.read.parquet(f"{folder}/{name}")
        assert (
            stage_df.columns == docs_df.columns
            and set(collect_sorted_rows(stage_df)) == expected_rows
        )
    assert stage_df.count() == len(expected_rows)
    assert {piece.doc_id for piece in packed_rows} == {row[1] for row in expected_rows}
    assert assert_valid_packing(packed_rows, 4096) > 1


@pytest.mark.parametrize("rows", [[], [(make_prose(1, 20), 1, None)]])
def test_unlabelled_input_passes_through(run_on, rows):
    assert [piece.doc_id for piece in run_on(rows)[1]] == [row[1] for row in rows]
