"""Grouped computations that are robust to key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log2,
    pmod,
    row_number,
    when,
    xxhash64,
)

_BANDS_PER_DOUBLING = 8


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, specified as ``name=(F.min, F.max or F.sum, column)``.

    A window would send an entire group to one task. Instead, groups are salted by ``spread_by``,
    and the partial aggregates are merged and joined back on keys and salt. Keys must not be null.
    """
    salted = _with_salt(df, spread_by)
    partial_aggs = salted.groupBy(*keys, "salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items())
    )
    window = Window.partitionBy(*keys)
    final_aggs = {
        name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregations.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [*keys, "salt"]).drop(
        "salt"
    )


def with_group_row_numbers(
    df: DataFrame, key: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add zero-based row numbers per group, in a deterministic order derived from ``id_cols``."""
    salted = _with_salt(df, *id_cols)
    running_count = F.sum("count").over(Window.partitionBy(key).orderBy("salt"))
    offsets = (
        salted.groupBy(key, "salt")
        .count()
        .withColumn(output_col, running_count - col("count"))
    )
    local_index = (
        row_number().over(Window.partitionBy(key, "salt").orderBy(*id_cols)) - 1
    )
    with_offsets = salted.join(offsets.drop("count"), [key, "salt"])
    return with_offsets.withColumn(output_col, col(output_col) + local_index).drop(
        "salt"
    )


def merge_spans(spans: DataFrame, gap: int = 0, **aggregations: Column) -> DataFrame:
    """Merge each document's (``start``, ``end``) spans that are at most ``gap`` apart."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", when(col("start") <= prev_max_end + gap, 0).otherwise(1)
    )
    agg_exprs = {"start": F.min("start"), "end": F.max("end"), **aggregations}
    numbered = flagged.withColumn("span", F.sum("opens").over(window))
    merged = numbered.groupBy("doc_id", "span").agg(
        *(c.alias(n) for n, c in agg_exprs.items())
    )
    return merged.drop("span")


def select_frequent_within_budget(
    entries: DataFrame, size: Column, budget: int
) -> DataFrame:
    """Select the entries with the highest ``uses``-to-size ratio whose total size fits ``budget``.

    This keeps the most frequent part of a vocabulary small enough to broadcast. The cutoff comes
    from a log-scale histogram, which avoids sorting the entries.
    """
    band = floor(_BANDS_PER_DOUBLING * log2(col("uses") / size))
    for band_index, band_size in sorted(
        entries.groupBy(band).agg(F.sum(size)).collect(), reverse=True
    ):
        budget -= band_size
        if budget < 0:
            return entries.filter(band > band_index)
    return entries


def _with_salt(df: DataFrame, *spread_by: str) -> DataFrame:
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("salt", pmod(xxhash64(*spread_by), lit(num_salts)))
