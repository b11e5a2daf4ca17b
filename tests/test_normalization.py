"""Edge-case tests for type conversion and filling missing values."""

from datetime import date
from math import inf, nan

import pytest

from tabpodium.operators.normalization import (
    convert_by_tags,
    convert_by_type,
    fill_missing_values,
)
from tests.support import collect_sorted_rows, session_settings


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_doubles_truncate_toward_zero_and_clamp_to_int_range(spark, table, ansi):
    int_max, int_min = 2**31 - 1, -(2**31)
    cases = [
        (1.9, 1),
        (-1.9, -1),
        (-0.4, 0),
        (None, 0),
        (nan, 0),
        (3e10, int_max),
        (-inf, int_min),
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        converted = convert_by_type(
            table(cases, "value double, expected int")
        ).collect()
    assert [row.value for row in converted] == [row.expected for row in converted]


def test_untagged_types_preserve_nulls(table):
    df = table([(None,) * 5], "a string, b int, c bigint, d boolean, e date")
    assert collect_sorted_rows(convert_by_type(df)) == [("0", 0, None, None, None)]


def test_convert_by_tags_casts_across_types_without_raising(table):
    df = table(
        [("7.9", 16777217.0, 5), ("two", nan, None)],
        "`a.b` string, `c``d` double, e int",
    )
    converted_df = convert_by_tags(df, {"a.b": "long", "c`d": "double", "e": "string"})
    assert converted_df.dtypes == [("a.b", "int"), ("c`d", "float"), ("e", "string")]
    assert collect_sorted_rows(converted_df) == [(0, 0.0, "0"), (7, 16777216.0, "5")]


def test_rejects_tag_for_missing_column(table):
    with pytest.raises(ValueError, match="lacks"):
        convert_by_tags(table([(1,)], "a int"), {"b": "int"})


def test_fill_changes_only_missing_values(table):
    day = date(2024, 3, 1)
    df = table(
        [(None, None, nan, None, None), (1, "", inf, True, day)],
        "target int, text string, number double, flag boolean, day date",
    )
    filled_df = fill_missing_values(df, untouched=["target"])
    assert collect_sorted_rows(filled_df) == [
        (1, "", inf, True, day),
        (None, "0", 0.0, False, None),
    ]
    assert collect_sorted_rows(
        fill_missing_values(filled_df, untouched=["target"])
    ) == collect_sorted_rows(filled_df)
