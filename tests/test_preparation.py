"""Tests for preparing labels and features from raw rows."""

import logging
from datetime import date
from math import inf, log1p

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import MinMaxScaler, StringIndexer, VectorAssembler

from tabpodium import Preparation, Recipe, for_mllib
from tabpodium.operators import vocabulary
from tests.sample_tables import VOYAGE_SCHEMA, generate_voyages
from tests.support import to_numpy_arrays, collect_sorted_rows

LATENESS_RECIPE = Recipe("late", ids=["id"])


def test_features_match_mllib_pipeline(table, folder):
    df = table(generate_voyages(), VOYAGE_SCHEMA)
    filled_df = df.withColumn("load", df.load.cast("int")).fillna(0).fillna("0")
    feature_cols = ["hull", "load", "wind", "berth_num", "port_num"]
    stages = [
        StringIndexer(
            inputCols=["late", "berth", "port"], outputCols=["label", *feature_cols[3:]]
        ),
        VectorAssembler(inputCols=feature_cols, outputCol="unscaled"),
        MinMaxScaler(inputCol="unscaled", outputCol="features"),
    ]
    expected_df = Pipeline(stages=stages).fit(filled_df).transform(filled_df)
    preparation = Preparation.fit(
        df.select(*reversed(df.columns)), LATENESS_RECIPE, folder
    )
    actual_df = for_mllib(preparation.transform(df))
    assert preparation.features == feature_cols
    assert (
        actual_df.schema["features"].dataType == expected_df.schema["features"].dataType
    )
    for actual, expected in zip(
        to_numpy_arrays(actual_df.orderBy("id")),
        to_numpy_arrays(expected_df.orderBy("id")),
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_loaded_preparation_clamps_unseen_values(spark, table, folder):
    schema = "id int, late string, size double, same int, port string"
    train_df = table([(1, "no", 10.0, 5, "a"), (2, "yes", 20.0, 5, "b")], schema)
    Preparation.fit(train_df, LATENESS_RECIPE, f"{folder}/fitted").save(
        f"{folder}/copy"
    )
    new_df = table(
        [(3, "?", inf, 9, "new"), (4, "no", 12.9, 5, "a"), (5, *[None] * 4)], schema
    )
    assert collect_sorted_rows(
        Preparation.load(spark, f"{folder}/copy").transform(new_df)
    ) == [
        (3, 2.0, [0.5, 1.0, 1.0]),
        (4, 0.0, [0.5, 0.2, 0.0]),
        (5, 2.0, [0.5, 0.0, 1.0]),
    ]


def test_supports_arbitrary_input_column_names(table, folder):
    schema = "`the.target` int, label string, features int, `it's ``${odd}``` double"
    df = table([(1, "a", 1, 0.5), (1, "a", 2, 1.5), (0, "b", 3, 2.5)], schema)
    recipe = Recipe("the.target", scale=False, keep_fractions=True)
    assert collect_sorted_rows(Preparation.fit(df, recipe, folder).transform(df)) == [
        (0.0, [1.0, 0.5, 0.0]),
        (0.0, [2.0, 1.5, 0.0]),
        (1.0, [3.0, 2.5, 1.0]),
    ]


def test_warns_on_date_columns_and_negative_inputs(table, folder, caplog):
    df = table(
        [(1, "no", date(2024, 3, 1), -3)], "id int, late string, day date, debt int"
    )
    with caplog.at_level(logging.WARNING):
        preparation = Preparation.fit(df, Recipe("late", ["id"], scale=False), folder)
    assert preparation.features == ["debt"]
    assert "neither text nor numbers: day" in caplog.text
    assert "negative values in debt: naive Bayes is ruled out" in caplog.text


@pytest.mark.parametrize(("bounds_error", "cap"), [(None, 9), (0.25, 1000)])
def test_coarse_bounds_do_not_clip_outlier(table, folder, bounds_error, cap):
    df = table(
        [("no", n % 10) for n in range(199)] + [("no", 1000)], "late string, fare int"
    )
    recipe = Recipe("late", treat_skew=True, scale=False, bounds_error=bounds_error)
    features, _ = to_numpy_arrays(Preparation.fit(df, recipe, folder).transform(df))
    assert features.max() == pytest.approx(log1p(cap))


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"target": "absent"}, "lacks the columns"),
        ({"target": "late", "inputs": ["late"]}, "cannot be an input"),
        ({"target": "late", "inputs": []}, "no text or numeric column"),
    ],
)
def test_rejects_invalid_recipe(table, folder, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        Preparation.fit(
            table(generate_voyages(5), VOYAGE_SCHEMA), Recipe(**options), folder
        )


@pytest.mark.parametrize("options", [{}, {"keep_fractions": True, "scale": False}])
def test_wide_join_packs_columns_without_changing_results(
    spark, folder, monkeypatch, options
):
    df = spark.range(0, 300, 1, 2).selectExpr(
        "id",
        "id % 2 AS late",
        "string(id % 250) AS name",
        "string(id % 120) AS `home.port`",
        "nullif(string(id % 3), '1') AS berth",
        "array(-3e9, 3e9, 2.5D, double('nan'), NULL)[id % 5] AS load",
        "int(id * 9999999 - 2147483648) AS debt",
        "id * 10000000000000001 AS serial",
        "float(id / 7) AS wind",
        "id % 4 = 0 AS insured",
        "7 AS hull",
    )
    preparation = Preparation.fit(df, Recipe("late", ["id"], **options), folder)
    expected = sorted(preparation.transform(df, as_fitted=True).collect())
    join_input_dtypes = []
    original_join_wide = vocabulary._join_wide

    def join_wide_spy(input_df, *args):
        join_input_dtypes.extend(input_df.dtypes)
        return original_join_wide(input_df, *args)

    monkeypatch.setattr(vocabulary, "_join_wide", join_wide_spy)
    monkeypatch.setattr(vocabulary, "BROADCAST_ENTRIES", 200)
    monkeypatch.setattr(vocabulary, "HOT_VALUES", 200)
    assert sorted(preparation.transform(df, as_fitted=True).collect()) == expected
    unpacked_cols = {name for name, dtype in join_input_dtypes if "double" in dtype}
    assert unpacked_cols == {"serial", "wind", *(["load"] if options else [])}
