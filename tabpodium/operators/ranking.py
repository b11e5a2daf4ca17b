"""Distributed ranking for groups too large for a window function, which uses one task per group.

A range-partitioned sort distributes each group across partitions. A row's rank is then derived
from its position within its partition and the sizes of the preceding partitions and groups.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tabpodium.functions.quoting import literal, quoted, text_array
from tabpodium.sources.tables import write_table

# Columns that record a row's partition and position after sorting.
POSITION_SCHEMA = "_partition int, _position bigint"


@dataclass(frozen=True)
class RankOffsets:
    """Per-partition and per-group offsets for converting row positions to ranks.

    ``sizes`` holds the row count of each group, in sort order. Adding a partition's offset from
    ``shifts`` to a row's position gives the row's global rank.
    """

    group: str
    sizes: Mapping[str, int]
    shifts: Sequence[int]

    def apply(self, sorted_df: DataFrame, output_col: str) -> DataFrame:
        """Replace the position columns with each row's zero-based rank within its group."""
        group_position = (
            f"int(array_position({text_array(self.sizes)}, {quoted(self.group)}))"
        )
        group_offset = f"{literal(accumulate(self.sizes.values(), initial=0))}[{group_position} - 1]"
        rank_expr = f"_position + {literal(self.shifts)}[_partition] - {group_offset}"
        return sorted_df.withColumn(output_col, expr(rank_expr)).drop(
            "_partition", "_position"
        )


def sort_for_ranking(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], path: str
) -> tuple[DataFrame, RankOffsets]:
    """Sort by ``group_col`` and ``order_by``, returning the sorted rows and their rank offsets.

    ``group_col`` must be a low-cardinality string column and ``order_by`` must have no ties. The
    rows and their positions are written to ``path`` so positions stay stable after executor loss.
    """
    sorted_df = df.orderBy(group_col, *order_by).selectExpr(
        "*",
        "spark_partition_id() AS _partition",
        "monotonically_increasing_id() AS _position",
    )
    sorted_df = write_table(sorted_df, path)
    segments = (
        sorted_df.groupBy("_partition", group_col)
        .agg(F.min("_position"), count("*"))
        .collect()
    )
    group_sizes: Counter[str] = Counter()
    partition_offsets = [0] * (1 + max((segment[0] for segment in segments), default=0))
    cumulative_count = 0
    for partition_id, group_key, first_position, row_count in sorted(segments):
        partition_offsets[partition_id] = cumulative_count - first_position
        group_sizes[group_key] += row_count
        cumulative_count += row_count
    return sorted_df, RankOffsets(group_col, dict(group_sizes), partition_offsets)
