"""Tests for profiling and outlier treatment against plain Python reference results."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from tabpodium.jobs import profiling as jobs
from tabpodium.operators.percentiles import compute_exact_percentiles
from tabpodium.operators.profiling import estimate_string_cardinality, count_nulls
from tabpodium.operators.skew import Treatment, compare_treated_values
from tests.support import index_by_first_column, get_physical_plan, to_pandas


def read_passengers(data_dir):
    return pd.read_parquet(f"{data_dir}/passengers.parquet").set_index("passenger_id")


def finite_values(column):
    values = column.astype(float)
    return values[np.isfinite(values)]


def assert_near_percentile(values, estimate, quantile, rank_error):
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_null_counts_match_per_column_counts(table):
    schema = "`a.b` int, c double, d string"
    df = table([(None, math.nan, ""), (1, None, None), (None, 2.0, " ")], schema)
    report = index_by_first_column(count_nulls(df))
    for name in df.columns:
        assert report[name].null_values_count == df.where(f"`{name}` IS NULL").count()
    assert [report[name].nan_count for name in df.columns] == [0, 1, 0]


def test_wide_null_report_scans_table_once(spark, small_tables, capsys):
    assert (
        get_physical_plan(jobs.null_report_wide(spark, small_tables), capsys).count(
            "FileScan"
        )
        == 1
    )


def test_exact_percentiles_match_sorted_reference(table):
    rng, num_rows = random.Random(1), 999
    columns = {
        "hot": [
            0.0 if rng.random() < 0.4 else rng.gauss(0, 9) for _ in range(num_rows)
        ],
        "vast": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-320, 308) for _ in range(num_rows)
        ],
        "dense": [1 + rng.randrange(10**6) * 2**-52 for _ in range(num_rows)],
        "sparse": [5.0] + [None] * (num_rows - 1),
        "absent": [None] * num_rows,
    }
    df = table(zip(*columns.values()), ", ".join(f"{name} double" for name in columns))
    percents = [1, 50, 99, 100]
    actual = compute_exact_percentiles(df, {name: name for name in columns}, percents)
    assert actual.pop("absent") == [None] * len(percents)
    for name, percentiles in actual.items():
        ordered = sorted(value for value in columns[name] if value is not None)
        assert percentiles == [
            ordered[math.ceil(p * len(ordered) / 100) - 1] for p in percents
        ]


@pytest.mark.parametrize("data", ["tables", "awkward_tables"])
def test_approximate_bounds_are_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    passengers = read_passengers(data_dir)
    estimates = jobs.percentile_bounds_approx(spark, data_dir).collect()
    assert len(estimates) == 11 * 2 * 2
    for row in estimates:
        values = finite_values(passengers[row.column_name])
        assert row.value_count == len(values)
        rank_error = jobs.ERROR_LEVELS[row.error_level]
        assert_near_percentile(values, row.estimate, row.pct / 100, rank_error)


@pytest.mark.parametrize("data", ["tables", "awkward_tables", "empty_tables"])
def test_distinct_estimates_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    passengers = read_passengers(data_dir)
    estimates = jobs.distinct_counts_approx(spark, data_dir).collect()
    assert len(estimates) == 8
    for row in estimates:
        exact_count = passengers[row.column_name].fillna("0").nunique()
        assert row.estimate == pytest.approx(exact_count, rel=0.05, abs=2)
        assert (row.total_rows, row.too_wide) == (len(passengers), row.estimate > 32)


def test_empty_string_counts_as_distinct_value(table):
    df = table([("",), (None,), ("0",)], "text string")
    assert estimate_string_cardinality(df, max_bins=32).first().estimate == 2


@pytest.mark.parametrize(
    ("treatment", "kind"),
    [
        (Treatment(None, 3, 3), "none"),
        (Treatment(1, 0, 9), "none"),
        (Treatment(1.1, -0.9, 9), "log"),
        (Treatment(1.1, -1, 9), "skipped"),
        (Treatment(-1.1, 0, 700), "exp"),
        (Treatment(-1.1, 0, 701), "skipped"),
    ],
)
def test_skips_treatment_that_would_produce_non_finite_values(treatment, kind):
    assert treatment.kind == kind


@pytest.mark.parametrize("data", ["tables", "awkward_tables"])
def test_treated_values_are_consistent_with_reported_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    passengers = read_passengers(data_dir)
    treated_pdf = to_pandas(jobs.skew_treated_values(spark, data_dir))
    assert {"fare", "drill_score", "ship_year", "balance"} <= set(
        treated_pdf.column_name
    )
    for name, group in treated_pdf.groupby("column_name"):
        values = finite_values(passengers[name])
        skew, low, high = (
            group[["skew", "lower_bound", "upper_bound"]].drop_duplicates().squeeze()
        )
        assert dict(zip(group.passenger_id, group.raw_value)) == values.to_dict()
        assert skew == pytest.approx(
            ((values - values.mean()) ** 3).mean() / np.std(values) ** 3
        )
        assert_near_percentile(values, low, 0.01, 0.001)
        assert_near_percentile(values, high, 0.99, 0.001)
        expected = group.raw_value
        if skew > 1 and low > -1:
            expected = np.log1p(expected.clip(low, high))
        if skew < -1 and high <= 700:
            expected = np.exp(expected.clip(low, high))
        np.testing.assert_allclose(group.treated_value, expected, rtol=1e-9)


def test_unskewed_columns_are_not_treated(table):
    df = table(
        [(1, 1.0, 5), (2, 2.0, 5), (3, 3.0, 5)], "id int, even double, constant int"
    )
    assert compare_treated_values(df, ["id"], 0.001).isEmpty()
