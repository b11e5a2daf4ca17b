"""Base classes and types shared by all classifiers."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from threading import Semaphore
from typing import Any, ClassVar, NamedTuple, Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from tabpodium.sources.tables import cached

# One hyperparameter grid point, keyed by MLlib parameter name.
Params = Mapping[str, Any]
# Maps a feature matrix of shape (features, rows) to predicted labels.
Predictor = Callable[[np.ndarray], np.ndarray]

# Number of feature values a scoring task needs to amortize its launch overhead.
SCORED_VALUES_PER_TASK = 300_000
# Number of training values at which a grid search spends longer on data than on launching jobs.
LARGE_VALUES = 4_000_000

EXPLANATION_SCHEMA = "measure string, label double, feature string, value double"


class Explanation(NamedTuple):
    """A single explanatory value for a fitted model, specific to one class if ``label`` is set."""

    measure: str
    label: float | None
    feature: str | None
    value: float


class Model(Protocol):
    """A fitted classifier."""

    @property
    def predictor(self) -> Predictor | None:
        """An executor-side function with the same predictions as ``transform``, if available."""

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``prediction`` and its ``probability`` or ``margin``."""

    def explain(self, features: Sequence[str]) -> list[Explanation] | DataFrame:
        """Return importances, coefficients or similar, as a DataFrame if the model is one."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder that ``load_model`` can read."""


@dataclass(frozen=True)
class Folds:
    """Training rows with ``label``, ``features`` and ``fold`` columns, and the size of each fold.

    ``partitions`` is the partition count, set when the layout is deterministic across clusters.
    ``stored`` holds the same rows before they are shuffled into that layout.
    """

    rows: DataFrame
    sizes: Sequence[int]
    classes: int
    width: int
    partitions: int | None = None
    stored: DataFrame | None = None

    @classmethod
    def count(cls, rows: DataFrame, folds: int, classes: int, width: int) -> Folds:
        """Create a ``Folds`` instance by counting the rows in each fold."""
        sizes = dict(rows.groupBy("fold").count().collect())
        return cls(rows, [sizes.get(fold, 0) for fold in range(folds)], classes, width)

    @property
    def are_large(self) -> bool:
        """Whether the data is large enough for grid search fits to benefit from shared passes."""
        return self.training_size() * self.width >= LARGE_VALUES

    def training_size(self, without: int | None = None) -> int:
        """Return the number of rows in ``training``."""
        return sum(size for fold, size in enumerate(self.sizes) if fold != without)

    def training(self, without: int | None = None) -> DataFrame:
        """Return the training rows, excluding fold ``without`` if given."""
        return self.rows if without is None else self.rows.filter(f"fold != {without}")

    def held_out(self, fold: int) -> DataFrame:
        """Return the validation rows for one fold."""
        return self.in_worthwhile_tasks(
            self.rows.filter(f"fold = {fold}"), self.sizes[fold]
        )

    def in_any_order(self) -> Folds:
        """Read large folds directly from their files to avoid a shuffle, a sort and a cache."""
        if self.stored is None or not self.are_large:
            return self
        return replace(self, rows=self.stored, partitions=None)

    @contextmanager
    def merged_reproducibly(self, values_per_task: int) -> Iterator[Folds]:
        """Merge small partitions deterministically, caching the result until the context exits.

        ``coalesce`` groups partitions by cache locality, which would change a seeded sample.
        """
        num_partitions = max(
            1, math.ceil(self.training_size(without=0) * self.width / values_per_task)
        )
        if num_partitions >= (self.partitions or 0):
            yield self
            return
        with_row_ids = self.rows.withColumn("_place", monotonically_increasing_id())
        merged = with_row_ids.repartition(
            num_partitions, "_place"
        ).sortWithinPartitions("fold", "_place")
        with cached(merged.drop("_place")) as rows:
            yield replace(self, rows=rows, partitions=num_partitions)

    def in_worthwhile_tasks(
        self, rows: DataFrame, count: int, values_per_task: int = SCORED_VALUES_PER_TASK
    ) -> DataFrame:
        """Coalesce small partitions to reduce task overhead; large DataFrames are unaffected."""
        return rows.coalesce(max(1, math.ceil(count * self.width / values_per_task)))


@dataclass
class Trainer(ABC):
    """Fits one type of classifier to folds. A fit holds one of the ``permits`` while it runs."""

    folds: Folds
    seed: int = 0
    permits: Semaphore = field(default_factory=Semaphore)

    binary_only: ClassVar[bool] = False
    non_negative_only: ClassVar[bool] = False
    # Whether row order affects the fitted model beyond rounding error.
    needs_layout: ClassVar[bool] = True
    # Whether fitting the whole grid costs no more than its most expensive point.
    one_fit_per_grid: ClassVar[bool] = False
    # Classifiers with the most sequential Spark jobs are scheduled first.
    jobs_per_fit: ClassVar[int] = 1
    # Number of feature values a training task needs to amortize its launch overhead.
    values_per_task: ClassVar[int] = 4_000_000

    @classmethod
    def arranged(cls, folds: Folds) -> AbstractContextManager[Folds]:
        """Provide the folds in this trainer's preferred layout for the duration of a search."""
        return nullcontext(folds if cls.needs_layout else folds.in_any_order())

    @abstractmethod
    def fit_grid(
        self, grid: Sequence[Params], without: int | None = None
    ) -> list[Model]:
        """Fit one model per grid point, excluding fold ``without`` if given."""

    def fit_together(
        self, grid: Sequence[Params], held_out_folds: Sequence[int | None]
    ) -> list[list[Model]] | None:
        """Fit the grid for each held-out fold in shared passes, or return None if unsupported."""
        return None
