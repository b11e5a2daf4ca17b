"""Incremental naive Bayes training on a stream of labelled rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tabpodium.functions.cleaning import to_category
from tabpodium.functions.quoting import array, literal
from tabpodium.models.naive_bayes import build_parameter_table
from tabpodium.operators.profiling import cleaned_numeric_exprs
from tabpodium.sources.tables import cached
from tabpodium.sources.versioned_table import VersionedTable
from tabpodium.streaming.job import StreamJob


@dataclass
class RunningNaiveBayes(StreamJob):
    """Multinomial naive Bayes on numeric ``inputs``, min-max scaled to [0, 1] over the full stream.

    Scaling is linear, so the state holds raw sums, minima and maxima per class and the sums are
    scaled afterwards. A late-arriving minimum or maximum therefore applies retroactively.
    """

    target: str
    inputs: Sequence[str]
    smoothing: float

    def __post_init__(self) -> None:
        self._model = VersionedTable(self.spark, f"{self.folder}/model")

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Build a writer that keeps one state row per class and saves the model on each batch."""
        numeric_exprs = cleaned_numeric_exprs(df)
        if invalid_inputs := [
            name for name in self.inputs if name not in numeric_exprs
        ]:
            raise ValueError(
                f"the inputs {invalid_inputs} are not numeric columns of the stream"
            )

        def aggregate_inputs(agg_func: str) -> str:
            return array(f"{agg_func}({numeric_exprs[name]})" for name in self.inputs)

        class_stats = df.groupBy(
            expr(f"{to_category(df.schema[self.target])} AS class_value")
        ).agg(
            expr("count(1) AS size"),
            expr(f"{aggregate_inputs('sum')} AS sums"),
            expr(f"{aggregate_inputs('min')} AS minima"),
            expr(f"{aggregate_inputs('max')} AS maxima"),
        )
        return class_stats.writeStream.outputMode("complete").foreachBatch(self._store)

    def result(self) -> DataFrame:
        """Return the row count, log prior and per-feature log weights for each class."""
        return self._model.read()

    def _store(self, class_stats: DataFrame, batch_id: int) -> None:
        with cached(class_stats):
            model = build_parameter_table(
                _scale_class_sums(class_stats, len(self.inputs)),
                self.smoothing,
                self.inputs,
            )
            self._model.replace(model.hint("rebalance"), batch_id)


def _scale_class_sums(class_stats: DataFrame, num_features: int) -> DataFrame:
    """Convert raw per-class sums to sums of min-max scaled features."""
    ranges = array(
        f"struct(min(minima[{i}]), max(maxima[{i}]))" for i in range(num_features)
    )
    scaled_sums = array(
        (
            "0.5D * size"
            if low == high
            else f"(sums[{i}] - size * {literal(low)}) / {literal(high - low)}"
        )
        for i, (low, high) in enumerate(class_stats.selectExpr(ranges).first()[0])
    )
    return class_stats.withColumn("sums", expr(scaled_sums))
