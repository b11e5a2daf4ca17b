"""Streaming accuracy metrics for predictions with delayed labels."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tabpodium.functions.quoting import column, quoted
from tabpodium.operators.feeds import TALLIES, Feeds, tally_predictions, with_accuracy
from tabpodium.plans.scoring import Scorer
from tabpodium.sources import files
from tabpodium.sources.tables import cached
from tabpodium.sources.versioned_table import VersionedTable
from tabpodium.streaming.job import StreamJob

_STATE_SCHEMA = "subjects string"
_CHANGE_SCHEMA = "sign int, record string, label string"
_MIN_VERSION = -(2**63)
_INITIAL_STATE = {"record": [_MIN_VERSION, None], "label": [_MIN_VERSION, None]}


@dataclass
class RunningAccuracy(StreamJob):
    """Track a model's accuracy grouped by the records' ``group`` column, such as a date.

    The state store holds each subject's latest record and latest label, in whichever order they
    arrive. A micro-batch updates only the subjects it contains: it retracts their previous
    contribution to the metrics and adds the new one, so updates and corrections replace earlier
    counts. Feed versions must be integers.

    The Python call overhead per state row far exceeds the cost of updating a subject, so subjects
    are hashed into ``shards`` with one state row each. The shard count is fixed on the first run
    and should be large enough to limit each shard to a few thousand subjects.
    """

    scorer: Scorer
    feeds: Feeds
    group: str
    shards: int = 8192

    has_large_state = True

    def __post_init__(self) -> None:
        self._figures = VersionedTable(
            self.spark, f"{self.folder}/figures", _sum_by_bucket
        )

    def writer(self, records: DataFrame, labels: DataFrame) -> DataStreamWriter:
        """Build a writer that stores only the metric deltas of each micro-batch."""
        feeds = self.feeds
        feature_columns = [slot.column for slot in self.scorer.preparation.slots]
        record = struct(
            column(self.group).alias("_bucket"), *map(column, feature_columns)
        )
        label = struct(column(feeds.target).alias("_actual"))
        labels = labels.where(f"{quoted(feeds.target)} IS NOT NULL")
        records = records.select(
            column(feeds.key), column(feeds.record_version), record
        )
        labels = labels.select(column(feeds.key), column(feeds.label_version), label)
        events = _to_events(records, "record").union(_to_events(labels, "label"))
        changes = _compute_changelog(events, self._first_shards()).select(
            col("sign").alias("_sign"),
            from_json("record", records.schema[-1].dataType).alias("record"),
            from_json("label", labels.schema[-1].dataType).alias("label"),
        )
        return changes.writeStream.outputMode("update").foreachBatch(self._update)

    def result(self) -> DataFrame:
        """Return the scored, labelled and correct row counts and the accuracy for each group."""
        metrics = self._figures.read().where("scored_rows > 0")
        return with_accuracy(metrics).withColumnRenamed("_bucket", self.group)

    def _first_shards(self) -> int:
        path = f"{self.folder}/shards.json"
        if not files.exists(self.spark, path):
            files.publish_document(self.spark, path, self.shards)
        return files.read_document(self.spark, path)

    def _update(self, changes: DataFrame, batch_id: int) -> None:
        with cached(changes):
            # A replayed batch is already written, but must be consumed for Spark to commit state.
            changes.count()
            df = changes.select("_sign", "record.*", "label.*")
            group_columns = ["_bucket", "_sign"]
            with self.scorer.scoring_batch(
                df, [*group_columns, "_actual"]
            ) as scored_df:
                delta_exprs = (f"_sign * {metric} AS {metric}" for metric in TALLIES)
                deltas = tally_predictions(
                    scored_df, group_columns, "_actual"
                ).selectExpr("_bucket", *delta_exprs)
                self._figures.upsert(deltas, batch_id)


def _to_events(feed: DataFrame, kind: str) -> DataFrame:
    """Convert a feed to events with JSON payloads, preserving types and nulls through pandas."""
    return (
        feed.toDF("subject", "version", "content")
        .where("subject IS NOT NULL")
        .selectExpr(
            "subject",
            f"'{kind}' AS kind",
            f"coalesce(bigint(version), {_MIN_VERSION}) AS version",
            "to_json(content) AS content",
        )
    )


def _compute_changelog(events: DataFrame, num_shards: int) -> DataFrame:
    """Emit each changed subject's old record and label with sign -1 and the new pair with +1."""

    def update_state(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = json.loads(state.get[0]) if state.exists else {}
        updates = {}
        for pdf in pdf_iter:
            columns = (
                pdf[name].tolist() for name in ("subject", "kind", "version", "content")
            )
            for subject, kind, version, content in zip(*columns):
                entry = updates.get(subject) or previous.get(subject, _INITIAL_STATE)
                if version >= entry[kind][0] and entry[kind] != [version, content]:
                    updates[subject] = {**entry, kind: [version, content]}
        if updates:
            state.update((json.dumps(previous | updates),))
            change_rows = [
                (sign, entry["record"][1], entry["label"][1])
                for subject, new_entry in updates.items()
                for sign, entry in (
                    (-1, previous.get(subject, _INITIAL_STATE)),
                    (1, new_entry),
                )
                if entry["record"][1] is not None
            ]
            if change_rows:
                yield pd.DataFrame(change_rows, columns=["sign", "record", "label"])

    events = events.withColumn("subject", to_json(array("subject")))
    events = events.withColumn("shard", pmod(xxhash64("subject"), lit(num_shards)))
    return events.groupBy("shard").applyInPandasWithState(
        update_state,
        _CHANGE_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _sum_by_bucket(changes: DataFrame) -> DataFrame:
    return changes.groupBy("_bucket").agg(
        *(F.sum(metric).alias(metric) for metric in TALLIES)
    )
