"""Test every operator with empty tables, null IDs, duplicate rows and conflicting column names."""

import pytest
from pyspark.sql.functions import lit

from tabpodium.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.samples import make_prose
from tests.support import assert_matches_sql

TEXT = make_prose(1, 30)
OTHER = make_prose(2, 30, "bb")
ROWS = [
    (1, TEXT, "aa"),
    (1, TEXT, "aa"),
    (2, "a", None),
    (2, TEXT, "aa"),
    (3, None, None),
]
ROWS += [(None, OTHER, "bb"), (None, None, None), (4, OTHER, "bb")]
CONFLICTING_COLUMN_NAMES = "row key hash salt score label count group rest shard start spans held_out a.b".split()

PER_ROW_QUERIES = [
    queries.predicted_languages,
    queries.quality_scores,
    queries.language_model_scores,
]
# Operators keyed by document ID, with a column to check and its expected values for IDs 1 to 4.
PER_ID_QUERIES = {
    queries.packed_pieces: ("piece", [0, 0, 0, 0]),
    queries.deduplicated_lines: (
        "n_lines",
        [t.count("\n") + 1 for t in (TEXT, TEXT, "", OTHER)],
    ),
    queries.deduplicated_substrings: ("n_removed", [0, 30, 0, 0]),
    queries.exact_copies: (
        "text_sha256",
        [brute_force.find_exact_duplicates(t) for t in (TEXT, TEXT, "", OTHER)],
    ),
    queries.token_counts: (
        "n_bytes",
        [len(t.encode()) for t in (TEXT, TEXT, "", OTHER)],
    ),
    queries.benchmark_leaks: ("contaminated", [False, False, False, True]),
    queries.near_copies: ("component_id", [1, 1, 3, 4]),
}
SQL_BY_QUERY = {
    queries.exact_copies: queries_sql.EXACT_COPIES,
    queries.deduplicated_lines: queries_sql.DEDUPLICATED_LINES,
    queries.deduplicated_substrings: queries_sql.DEDUPLICATED_SUBSTRINGS,
}


def write_tables(table, data_dir, condition):
    docs_df = table(ROWS, "doc_id long, text string, lang string")
    tables_by_name = {
        "documents": docs_df.withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("other"))
        ),
        "labels": table(
            [(1, 1), (1, 1), (3, 0), (None, 1), (4, None)], "doc_id long, quality int"
        ),
        "benchmark": table([(None, OTHER), (1, None)], "item_id long, text string"),
    }
    for name, df in tables_by_name.items():
        df.filter(condition).coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_folder(table, tmp_path_factory):
    return write_tables(table, tmp_path_factory.mktemp("odd"), "true")


@pytest.fixture(scope="module")
def empty_folder(table, tmp_path_factory):
    return write_tables(table, tmp_path_factory.mktemp("empty"), "false")


@pytest.mark.parametrize("query", [*PER_ROW_QUERIES, *PER_ID_QUERIES])
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    result_df = query(spark, empty_folder)
    assert result_df.columns[0] == "doc_id" and result_df.collect() == []


@pytest.mark.parametrize("query", PER_ROW_QUERIES)
def test_scores_each_row_independently(spark, odd_folder, query):
    rows = query(spark, odd_folder).orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == [None, None, 1, 1, 2, 2, 3, 4]
    assert rows[2] == pytest.approx(rows[3]) and not [
        row for row in rows if None in row[1:]
    ]


@pytest.mark.parametrize("query", PER_ID_QUERIES)
def test_returns_one_row_per_doc_id(spark, odd_folder, query):
    column, expected = PER_ID_QUERIES[query]
    rows = query(spark, odd_folder).collect()
    assert sorted((row.doc_id, row[column]) for row in rows) == list(
        enumerate(expected, start=1)
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
@pytest.mark.parametrize("source", ["small_tables", "odd_folder"])
def test_query_matches_reference_sql(spark, request, source, query):
    data_dir = request.getfixturevalue(source)
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
