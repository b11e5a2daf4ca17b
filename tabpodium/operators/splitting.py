"""Reproducible train/test splits and cross-validation folds."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    inline,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tabpodium.functions.cleaning import to_category
from tabpodium.functions.quoting import array, column, literal, quoted, struct

# Column holding the pseudo-random hash that determines a row's split.
DRAW = "_draw"
# Groups of duplicate rows larger than this are distributed across multiple tasks.
COPIES_PER_TASK = 100_000


@dataclass(frozen=True)
class Split:
    """Hash-based assignment of rows to the test set or a training fold.

    Assignment uses a seeded hash rather than row position, so it is deterministic across clusters
    and retries. With a ``key``, the hash is the first eight hex digits of the MD5 of
    ``"<seed>|<key>"``: any system can reproduce it, and rows with the same key stay together.
    Without a key, the whole row is hashed and duplicate rows are assigned independently, at the
    cost of one shuffle.
    """

    key: str | None = None
    seed: int = 42
    train_percent: int = 70
    folds: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.train_percent <= 100:
            raise ValueError(
                f"train_percent must be from 1 to 100: {self.train_percent}"
            )
        if self.folds < 2:
            raise ValueError(f"cross-validation needs at least two folds: {self.folds}")

    @property
    def is_training(self) -> Column:
        """Whether a row hashed by ``draw`` belongs to the training set."""
        return expr(f"{DRAW} % 100 < {self.train_percent}")

    @property
    def fold(self) -> Column:
        """The fold index of a row hashed by ``draw``, or null for test rows."""
        return when(self.is_training, expr(f"int({DRAW} DIV 100 % {self.folds})"))

    def draw(self, rows: DataFrame) -> DataFrame:
        """Add the hash column from which ``is_training`` and ``fold`` are derived."""
        return self.separate_copies(self.hash_rows(rows))

    def hash_rows(self, rows: DataFrame) -> DataFrame:
        """Hash rows without a shuffle (first step of ``draw``). Duplicates still share a hash."""
        if self.key is None:
            # xxhash64 skips nulls, so add a null mask to distinguish (1, null) from (null, 1).
            null_mask = array(f"{quoted(name)} IS NULL" for name in rows.columns)
            return rows.withColumn(
                DRAW, expr(f"xxhash64({self.seed}L, struct(*), {null_mask})")
            )
        digest = f"md5(concat_ws('|', '{self.seed}', string({quoted(self.key)})))"
        return rows.withColumn(
            DRAW, expr(f"bigint(conv(substr({digest}, 1, 8), 16, 10))")
        )

    def separate_copies(self, hashed_df: DataFrame) -> DataFrame:
        """Give duplicate rows independent hashes, unless the split has a ``key``.

        This is the second step of ``draw``. It can run after any row-wise transformation that
        reduces row width.
        """
        if self.key is not None:
            return hashed_df
        columns = {field.name: col("row")[field.name] for field in hashed_df.schema}
        columns[DRAW] = shiftrightunsigned(xxhash64(columns[DRAW], "copy"), 1)
        return _number_duplicates(hashed_df).select(
            *(
                columns[f.name].alias(f.name, metadata=f.metadata)
                for f in hashed_df.schema
            )
        )

    def deal(self, hashed_df: DataFrame) -> DataFrame:
        """Add ``side`` (``train`` or ``test``) and ``fold`` columns to the output of ``draw``."""
        check_reserved_columns(hashed_df.columns)
        side = when(self.is_training, "train").otherwise("test")
        return hashed_df.withColumns({"side": side, "fold": self.fold})

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``side`` and ``fold``."""
        return self.deal(self.draw(rows)).drop(DRAW)


def check_reserved_columns(names: Iterable[str]) -> None:
    """Raise ``ValueError`` if a column would be overwritten by ``side`` or ``fold``."""
    if conflicts := [name for name in names if name.lower() in ("side", "fold")]:
        raise ValueError(f"rename the columns {conflicts}: the split needs their names")


def write_sides(assigned: DataFrame, path: str, by_fold: bool = False) -> DataFrame:
    """Write rows as Parquet partitioned by ``side`` and read them back.

    ``by_fold`` also partitions by ``fold``, so each fold can be read without scanning the others.
    """
    assigned.write.partitionBy(["side", "fold"] if by_fold else ["side"]).parquet(path)
    return assigned.sparkSession.read.schema(assigned.schema).parquet(path)


def compute_class_balance(df: DataFrame, target: str, split: Split) -> DataFrame:
    """Compute class counts and proportions for each fold and the test set, including zeros."""
    subset_filters = {f"fold{fold}": f"fold = {fold}" for fold in range(split.folds)}
    subset_filters["test"] = "fold IS NULL"
    subset_counts_expr = array(
        struct({"portion": literal(subset), "row_count": f"count_if({condition})"})
        for subset, condition in subset_filters.items()
    )
    class_value = expr(to_category(df.schema[target]))
    counts_df = (
        split.draw(df)
        .select(class_value.alias("class_value"), split.fold.alias("fold"))
        .groupBy("class_value")
        .agg(expr(f"{subset_counts_expr} AS portions"))
        .select("class_value", inline("portions"))
    )
    totals_df = counts_df.groupBy("portion").agg(
        F.sum("row_count").alias("portion_rows")
    )
    return counts_df.join(broadcast(totals_df), "portion").selectExpr(
        "portion",
        "class_value",
        "row_count",
        "try_divide(row_count, portion_rows) AS class_share",
    )


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Return each ``row`` as a struct, with a ``copy`` index that distinguishes duplicates.

    Duplicates are aggregated into a count before the shuffle and exploded again afterwards.
    Large groups are first split into chunks and repartitioned across tasks.
    """
    counts_df = rows.groupBy(*map(column, rows.columns)).agg(
        expr("count(1) AS _copies")
    )
    row_struct = struct({name: quoted(name) for name in rows.columns})
    chunks_df = counts_df.selectExpr(
        f"{row_struct} AS row",
        "_copies",
        f"explode(sequence(1L, _copies, {COPIES_PER_TASK}L)) AS first",
    )
    is_large = col("_copies") > COPIES_PER_TASK
    balanced_df = chunks_df.filter(~is_large).union(
        chunks_df.filter(is_large).repartition("row", "first")
    )
    chunk_end = f"least(first + {COPIES_PER_TASK - 1}, _copies)"
    return balanced_df.selectExpr(
        "row", f"explode(sequence(first, {chunk_end})) AS copy"
    )
