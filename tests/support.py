"""Shared test helpers for collecting and comparing results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def collect_sorted_rows(df):
    """Collect rows as tuples, sorted so their order does not depend on the query plan."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def index_by_first_column(df):
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def to_pandas(df):
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def to_numpy_arrays(prepared_df):
    """Return the features and labels of a prepared DataFrame as NumPy arrays."""
    rows = prepared_df.select("features", "label").collect()
    return np.array([list(row.features) for row in rows]), np.array(
        [row.label for row in rows]
    )


def get_physical_plan(df, capsys):
    """Return the physical plan as a string."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(statement, data_dir):
    """Run a DuckDB statement on the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return pa.table(conn.sql(statement))


def compute_majority_class_accuracy(data_dir, relation, target):
    """Return the majority-class baseline accuracy for a DuckDB relation, as a percentage."""
    class_counts_sql = f"(SELECT count(*) AS size FROM {relation} GROUP BY {target})"
    return run_sql(
        f"SELECT 100 * max(size) / sum(size) FROM {class_counts_sql}", data_dir
    )[0][0].as_py()


def assert_beats_baseline(leaderboard, baseline_accuracy, margin, naive_bayes_margin=3):
    """Assert that every classifier beats the baseline by at least `margin` percentage points.

    Naive Bayes is checked against `naive_bayes_margin` instead.
    """
    assert len(leaderboard)
    for row in leaderboard.itertuples():
        required_margin = (
            naive_bayes_margin if row.classifier == "NaiveBayes" else margin
        )
        assert row.accuracy >= baseline_accuracy + required_margin, row
        assert row.result == str(row.accuracy)[:5]


def assert_matches_sql(df, statement, data_dir):
    """Assert that `df` has the same columns, types and rows as the SQL result.

    Row order is ignored, and floats are compared with a relative tolerance of 1e-9.
    """
    actual, expected = df.toArrow(), run_sql(statement, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {field.name}"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            assert not [pair for pair in pairs if pair[0] != pair[1]][:5], field.name


def get_class_names(preparation):
    """Return the class names ordered by label index."""
    return [value for _, value in collect_sorted_rows(preparation.class_table)]
