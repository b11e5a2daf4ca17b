"""Frequency-based string indexing for columns of any cardinality.

MLlib's ``StringIndexer`` produces the same indexes but holds all values in one array on one machine.
Columns such as names and tickets grow with the table, so here the index is stored as a table, and
the lookup strategy depends on each column's measured cardinality:

* low-cardinality columns are looked up in an array literal;
* columns that fit within the broadcast limit use a broadcast join;
* the remaining high-cardinality ("wide") columns broadcast only their hot keys. Rare keys use a
  shuffle join, which avoids skew. The other indexes are bit-packed during the shuffle.

Streaming queries instead look up only each micro-batch's values, in a copy sorted by hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    xxhash64,
)

from tabpodium.functions.bit_fields import pack_bit_fields
from tabpodium.functions.cleaning import to_category
from tabpodium.functions.codegen import add_codegen_barrier
from tabpodium.functions.quoting import alias_expressions, quoted, text_array
from tabpodium.operators.ranking import POSITION_SCHEMA, RankOffsets, sort_for_ranking
from tabpodium.operators.reshaping import melt, with_column_names
from tabpodium.sources import files, lookup_table
from tabpodium.sources.tables import cached, checkpoint_rows

# Strings of at least this many bytes are keyed by their SHA-256 hex digest, which has this length.
# An entry count therefore also bounds the size in bytes, and short strings cannot collide with digests.
KEY_BYTES = 64
# Columns with at most this many categories, all shorter than KEY_BYTES, are encoded without a join.
LISTED_CATEGORIES = 100
# Maximum total entries across fully broadcast columns, which are selected smallest first.
BROADCAST_ENTRIES = 500_000
# A key in a wide column is hot if it occurs in at least 1 in N rows, so at most N keys can be hot.
HOT_VALUES = 100_000

_STORED_SCHEMA = (
    f"column_name string, category string, row_count bigint, {POSITION_SCHEMA}"
)
_ENTRY_KEY = ["column_name", "category"]


def count_categories(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each cleaned value, cast to string, in every column."""
    melted_df = melt(df, {field.name: to_category(field) for field in df.schema})
    return (
        with_column_names(melted_df, df.columns)
        .groupBy("column_name", col("value").alias("category"))
        .agg(count("*").alias("row_count"))
    )


def rank_categories(counts_df: DataFrame, path: str, name: str) -> DataFrame:
    """Add each category's index as column ``name``, writing a sorted staging table to ``path``."""
    sorted_df, rank_offsets = _sort_categories(counts_df, path)
    return rank_offsets.apply(sorted_df, name)


class BatchEntries(NamedTuple):
    """The vocabulary entries for a batch, with the entry count and the batch's row count."""

    entries: DataFrame
    size: int
    rows: int


@dataclass(frozen=True)
class Vocabulary:
    """Zero-based category indexes per column, ordered by descending count and then by code point.

    ``sizes`` holds each column's cardinality, and ``listed`` holds the category values of the
    low-cardinality columns.
    """

    placed: DataFrame
    ranks: RankOffsets
    sizes: Mapping[str, int]
    listed: Mapping[str, Sequence[str]]
    folder: str
    batch: BatchEntries | None = None

    @classmethod
    def fit(cls, df: DataFrame, folder: str) -> Vocabulary:
        """Index every column in a single scan and save the result to ``folder``."""
        sorted_df, rank_offsets = _sort_categories(
            count_categories(df), f"{folder}/categories"
        )
        sizes = {name: rank_offsets.sizes.get(name, 0) for name in df.columns}
        small_columns = [
            name for name, size in sizes.items() if size <= LISTED_CATEGORIES
        ]
        short_categories_df = sorted_df.filter(f"octet_length(category) < {KEY_BYTES}")
        categories = _collect_categories(short_categories_df, small_columns)
        listed = {
            name: categories[name]
            for name in small_columns
            if len(categories[name]) == sizes[name]
        }
        vocabulary = cls(sorted_df, rank_offsets, sizes, listed, folder)
        vocabulary._publish(folder)
        return vocabulary

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Vocabulary:
        """Load a saved vocabulary."""
        metadata = files.read_document(spark, f"{folder}/vocabulary.json")
        sorted_df = spark.read.schema(_STORED_SCHEMA).parquet(f"{folder}/categories")
        return cls(
            sorted_df,
            RankOffsets(**metadata["ranks"]),
            metadata["sizes"],
            metadata["listed"],
            folder,
        )

    def save(self, folder: str) -> None:
        """Copy the vocabulary to a new folder."""
        self.placed.write.parquet(f"{folder}/categories")
        self._publish(folder)

    @property
    def entries(self) -> DataFrame:
        """The ``category_index`` and ``row_count`` of each ``column_name`` and ``category``."""
        ranked_df = self.ranks.apply(self.placed, "category_index")
        return ranked_df.select(
            "column_name", "category", "category_index", "row_count"
        )

    @property
    def has_wide_columns(self) -> bool:
        """Whether encoding all columns requires shuffling the rows."""
        return bool(
            self._wide_columns([name for name in self.sizes if name not in self.listed])
        )

    @contextmanager
    def narrowed_to(self, rows: DataFrame) -> Iterator[Vocabulary]:
        """Yield a temporary vocabulary filtered to the values in ``rows``, unpersisted on exit.

        For up to 1,000 distinct values, only the matching Parquet pages are read, so the cost of
        a small batch does not depend on the size of the training table.
        """
        join_fields = [
            f for f in rows.schema if f.name in self.sizes and f.name not in self.listed
        ]
        if not join_fields:
            yield self
            return
        keys = rows.selectExpr(
            *alias_expressions(
                {f.name: _lookup_key(to_category(f)) for f in join_fields}
            )
        )
        counts_df = count_categories(keys)
        lookup_df = self._by_hash
        hashes = counts_df.select(xxhash64(*_ENTRY_KEY)).take(
            lookup_table.MAX_PUSHDOWN_KEYS + 1
        )
        if len(hashes) <= lookup_table.MAX_PUSHDOWN_KEYS:
            lookup_df = lookup_table.filter_by_keys(
                lookup_df, "hash", [row[0] for row in hashes]
            )
        total_rows = rows.count()
        with cached(
            self._recounted(keys, lookup_df.drop("hash"), total_rows)
        ) as entries:
            yield replace(
                self, batch=BatchEntries(entries, entries.count(), total_rows)
            )

    def encode(self, rows: DataFrame, *, as_fitted: bool = False) -> DataFrame:
        """Replace each indexed column with its index as a double; unseen values get the last index.

        Set ``as_fitted`` only if ``rows`` is the data the vocabulary was fitted on. The stored
        counts are then reused to find hot keys, which avoids recounting.
        """
        column_exprs = {name: quoted(name) for name in rows.columns}
        join_columns = []
        for field in rows.schema:
            if field.name in self.listed:
                column_exprs[field.name] = _category_index_expr(
                    self.listed[field.name], to_category(field)
                )
            elif field.name in self.sizes:
                column_exprs[field.name] = _lookup_key(to_category(field))
                join_columns.append(field.name)
        rows = rows.selectExpr(*alias_expressions(column_exprs))

        wide, lookup_df = self._wide_columns(join_columns), self._keyed
        if self.batch:
            lookup_df, entry_count, total_rows = self.batch
            wide, counts_df = (
                join_columns if entry_count > BROADCAST_ENTRIES else []
            ), lookup_df
        elif wide and as_fitted:
            total_rows = (
                _filter_by_column(lookup_df, wide[0]).agg(F.sum("row_count")).first()[0]
            )
            counts_df = lookup_df
        elif wide:
            rows = checkpoint_rows(rows)
            total_rows = rows.count()
            counts_df = self._recounted(
                rows.selectExpr(*map(quoted, wide)), lookup_df, total_rows
            )
            counts_df = checkpoint_rows(counts_df)
        for name in (name for name in join_columns if name not in wide):
            joined_df = _join_broadcast(rows, name, _filter_by_column(lookup_df, name))
            rows = self._with_index(joined_df, name, rows.columns)
        return self._encode_wide(rows, wide, counts_df, total_rows) if wide else rows

    def _encode_wide(
        self, rows: DataFrame, wide: Sequence[str], counts_df: DataFrame, total: int
    ) -> DataFrame:
        """Encode the high-cardinality ``wide`` columns. The others must already be encoded."""
        column_exprs = {name: quoted(name) for name in rows.columns}
        encoded = [
            name for name in column_exprs if name in self.sizes and name not in wide
        ]
        pack_exprs, unpack_exprs = pack_bit_fields(
            {n: (column_exprs[n], 0, self.sizes[n]) for n in encoded}, "_indexes"
        )
        passthrough_exprs = (
            column_exprs[name] for name in column_exprs if name not in encoded
        )
        rows = add_codegen_barrier(
            rows.selectExpr(*passthrough_exprs, *alias_expressions(pack_exprs))
        )
        for name in wide:
            joined_df = _join_wide(
                rows, name, _filter_by_column(counts_df, name), total
            )
            rows = self._with_index(joined_df, name, rows.columns)
        return rows.selectExpr(*alias_expressions(column_exprs | unpack_exprs))

    def _with_index(
        self, joined_df: DataFrame, name: str, columns: Sequence[str]
    ) -> DataFrame:
        index_expr = f"double(least(_index, {self.sizes[name]}L))"
        return joined_df.selectExpr(
            *alias_expressions({c: quoted(c) for c in columns} | {name: index_expr})
        )

    @property
    def _keyed(self) -> DataFrame:
        return self.entries.withColumn("category", expr(_lookup_key("category")))

    @cached_property
    def _by_hash(self) -> DataFrame:
        """The entries sorted by ``hash``, written on first use and shared across streams."""
        spark = self.placed.sparkSession
        pointer_path = f"{self.folder}/by_hash.json"
        hashed_df = self._keyed.drop("row_count").withColumn(
            "hash", xxhash64(*_ENTRY_KEY)
        )
        if not files.exists(spark, pointer_path):
            name = files.make_unique_name("by_hash")
            lookup_table.write_lookup_table(hashed_df, "hash", f"{self.folder}/{name}")
            with suppress(FileExistsError):
                files.publish_document(spark, pointer_path, name)
        path = f"{self.folder}/{files.read_document(spark, pointer_path)}"
        return spark.read.schema(hashed_df.schema).parquet(path)

    def _wide_columns(self, columns: Sequence[str]) -> list[str]:
        sorted_columns = sorted(columns, key=self.sizes.get)
        cumulative_sizes = accumulate(self.sizes[name] for name in sorted_columns)
        return [
            name
            for name, total in zip(sorted_columns, cumulative_sizes)
            if total > BROADCAST_ENTRIES
        ]

    def _recounted(
        self, keys: DataFrame, lookup_df: DataFrame, total: int
    ) -> DataFrame:
        """Return entries for the values in ``keys``, with row counts recomputed from that data.

        Values unseen in training can also be hot keys, so they get an index after all known ones.
        For small inputs, a broadcast semi join filters the stored entries to avoid a full shuffle.
        """
        counts_df = count_categories(keys)
        known_df = lookup_df.filter(col("column_name").isin(keys.columns)).drop(
            "row_count"
        )
        if total * len(keys.columns) <= BROADCAST_ENTRIES:
            known_df = known_df.join(
                broadcast(counts_df.select(*_ENTRY_KEY)), _ENTRY_KEY, "left_semi"
            )
        index_expr = coalesce("category_index", lit(max(self.sizes.values())))
        return counts_df.join(known_df, _ENTRY_KEY, "left").withColumn(
            "category_index", index_expr
        )

    def _publish(self, folder: str) -> None:
        metadata = {
            "ranks": vars(self.ranks),
            "sizes": self.sizes,
            "listed": self.listed,
        }
        files.publish_document(
            self.placed.sparkSession, f"{folder}/vocabulary.json", metadata
        )


def _sort_categories(counts_df: DataFrame, path: str) -> tuple[DataFrame, RankOffsets]:
    return sort_for_ranking(
        counts_df, "column_name", [desc("row_count"), "category"], path
    )


def _collect_categories(
    sorted_df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Collect the categories of low-cardinality columns to the driver, in index order."""
    categories: dict[str, list[str]] = {name: [] for name in columns}
    filtered_df = sorted_df.filter(col("column_name").isin(*columns))
    for _, name, category in sorted(
        filtered_df.select("_position", "column_name", "category").collect()
    ):
        categories[name].append(category)
    return categories


def _category_index_expr(categories: Sequence[str], text: str) -> str:
    """Build a SQL index lookup. Frequent categories come first, so the scan is usually short."""
    position = f"array_position({text_array(categories)}, {text})"
    return f"double(pmod({position} - 1, {len(categories) + 1}))"


def _lookup_key(text: str) -> str:
    return f"if(octet_length({text}) < {KEY_BYTES}, {text}, sha2({text}, 256))"


def _filter_by_column(entries: DataFrame, name: str) -> DataFrame:
    return entries.filter(col("column_name") == name)


def _join_broadcast(rows: DataFrame, name: str, entries: DataFrame) -> DataFrame:
    """Add each key's ``_index`` with a broadcast join. Unmatched keys get null."""
    lookup_df = entries.selectExpr("category AS _key", "category_index AS _index")
    return rows.join(broadcast(lookup_df), expr(f"{quoted(name)} = _key"), "left")


def _join_wide(rows: DataFrame, name: str, entries: DataFrame, total: int) -> DataFrame:
    """Add each key's ``_index`` with a skew-aware join, based on its frequency in ``total`` rows.

    Hot keys are matched by a broadcast join. Those rows then use their partition ID as the
    shuffle join key, so they stay distributed instead of landing in a single partition.
    """
    is_hot = col("row_count") >= total / HOT_VALUES
    rows = _join_broadcast(rows, name, entries.filter(is_hot))
    if total <= HOT_VALUES:
        return rows
    join_key = expr(f"if(_index IS NULL, {quoted(name)}, string(spark_partition_id()))")
    rare_df = entries.filter(~is_hot).selectExpr(
        "category AS _route", "category_index AS _rare_index"
    )
    return (
        rows.withColumn("_route", join_key)
        .join(rare_df, "_route", "left")
        .withColumn("_index", coalesce("_index", "_rare_index"))
    )
