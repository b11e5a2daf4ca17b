"""Preprocessed and split data, materialised once so that every fit and retry uses the same rows."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from tabpodium.functions.quoting import column
from tabpodium.functions.vectors import to_vector_layout, vector_values
from tabpodium.models.base import Folds
from tabpodium.operators.preparation import Preparation, Recipe
from tabpodium.operators.splitting import (
    DRAW,
    Split,
    check_reserved_columns,
    write_sides,
)
from tabpodium.sources import files

# Bounds on the feature values per training partition. The maximum takes about 256 MB.
FEWEST_VALUES = 25_000
MAX_VALUES_PER_PARTITION = 32_000_000


@dataclass(frozen=True)
class TrainingSet:
    """A fitted ``Preparation`` and the preprocessed ``rows``, each with its ``side`` and ``fold``.

    Train and test rows are stored in separate files, and trainers receive only the ``folds``. With
    ``fit_on_train``, preprocessing is also fitted on the training rows only, which prevents test
    data leakage. Otherwise it is fitted on all rows.
    """

    preparation: Preparation
    rows: DataFrame
    folds: Folds
    test_size: int
    split: Split
    fit_on_train: bool

    @classmethod
    def build(
        cls,
        df: DataFrame,
        recipe: Recipe,
        split: Split,
        folder: str,
        fit_on_train: bool = False,
    ) -> TrainingSet:
        """Preprocess, split and write ``df``, or reuse the existing training set in ``folder``.

        Reuse requires the same, unchanged input files. Changes to non-file sources or to
        transformations between the files and ``df`` cannot be detected.
        """
        spark = df.sparkSession
        path = _manifest_path(folder)
        input_digest = files.compute_input_digest(df)
        if not files.exists(spark, path):
            # Write the manifest last so that partial output from an interrupted attempt is never read.
            manifest = _store(df, recipe, split, folder, fit_on_train)
            files.publish_document(spark, path, {**manifest, "source": input_digest})
        elif files.read_document(spark, path)["source"] != input_digest:
            raise ValueError(f"the input files have changed since {folder} was started")
        stored = cls.load(spark, folder)
        requested_config = (recipe, split, fit_on_train)
        if (
            stored.preparation.recipe,
            stored.split,
            stored.fit_on_train,
        ) != requested_config:
            raise ValueError(
                f"{folder} holds rows that were prepared or split in another way"
            )
        return stored

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TrainingSet:
        """Load a training set written by ``build``."""
        manifest = files.read_document(spark, _manifest_path(folder))
        data_path = f"{folder}/{manifest['data']}"
        preparation = Preparation.load(spark, f"{data_path}/preparation")
        df = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            f"{data_path}/rows"
        )
        train_df = df.filter("side = 'train'")
        folds = Folds(
            _repartition_deterministically(train_df, manifest["partitions"]),
            manifest["fold_sizes"],
            preparation.classes,
            len(preparation.slots),
            manifest["partitions"],
            train_df.select("label", "features", "fold"),
        )
        df = df.selectExpr(f"* EXCEPT ({DRAW}, fold, side)", "fold", "side")
        split = Split(**manifest["split"])
        return cls(
            preparation,
            df,
            folds,
            manifest["test_size"],
            split,
            manifest["fit_on_train"],
        )

    @property
    def test_rows(self) -> DataFrame:
        """The test rows, held out from model fitting."""
        return self.rows.filter("side = 'test'")

    def preview(self, count: int) -> DataFrame:
        """Return up to ``count`` preprocessed rows, ordered by ID if any, with features as an array."""
        df = self.rows.drop("side", "fold")
        if id_columns := self.preparation.recipe.ids:
            df = df.orderBy(*map(column, id_columns))
        return df.limit(count).withColumn("features", vector_values("features"))


def _store(
    df: DataFrame, recipe: Recipe, split: Split, folder: str, fit_on_train: bool
) -> dict:
    """Write the fitted preprocessing and rows to a unique directory and return the manifest.

    Duplicate rows are disambiguated after preprocessing, when rows are narrower, unless fitting
    the preprocessing requires the train/test split first.
    """
    check_reserved_columns(recipe.ids)
    spark = df.sparkSession
    data_dir = files.make_unique_name("data")
    hashed_df = split.draw(df) if fit_on_train else split.hash_rows(df)
    fit_df = hashed_df.filter(split.is_training).drop(DRAW) if fit_on_train else df
    preparation = Preparation.fit(fit_df, recipe, f"{folder}/{data_dir}/preparation")
    prepared_df = preparation.transform(
        hashed_df, [*recipe.ids, DRAW], as_fitted=not fit_on_train
    )
    prepared_df = split.deal(
        prepared_df if fit_on_train else split.separate_copies(prepared_df)
    )
    prepared_df, schema = to_vector_layout(
        prepared_df.withColumn(DRAW, xxhash64(DRAW, "label", "features"))
    )
    prepared_df = write_sides(prepared_df, f"{folder}/{data_dir}/rows", by_fold=True)
    counts_by_fold = dict(prepared_df.groupBy("fold").count().collect())
    fold_sizes = [counts_by_fold.get(fold, 0) for fold in range(split.folds)]
    return {
        "data": data_dir,
        "schema": schema.jsonValue(),
        "fold_sizes": fold_sizes,
        "partitions": _choose_partition_count(sum(fold_sizes) * len(preparation.slots)),
        "test_size": counts_by_fold.get(None, 0),
        "split": asdict(split),
        "fit_on_train": fit_on_train,
    }


def _manifest_path(folder: str) -> str:
    return f"{folder}/training_set.json"


def _choose_partition_count(values: int) -> int:
    """Scale partition count and size together up to the size limit, regardless of cluster size."""
    return max(
        math.isqrt(values // FEWEST_VALUES) + 1,
        math.ceil(values / MAX_VALUES_PER_PARTITION),
    )


def _repartition_deterministically(rows: DataFrame, partitions: int) -> DataFrame:
    """Repartition evenly and sort so the layout depends only on the data, not how files are read.

    Training makes hundreds of passes over the data, each bottlenecked by the largest
    partition. MLlib's seeded sampling is reproducible only if the layout is deterministic.
    """
    sorted_df = rows.repartition(partitions, DRAW).sortWithinPartitions("fold", DRAW)
    return sorted_df.select("label", "features", "fold")
