"""Helpers for running numpy code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, pmod, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tabpodium
from tabpodium.llm.kernels.ragged import even_slices
from tabpodium.sources.files import make_unique_name, publish_file, get_shared_folder

# The columns of a result batch, as numpy or Arrow arrays in schema order.
Columns = Sequence[Any]

TEXT_BYTES_PER_BATCH = 4 << 20
# A shuffle creates a block per pair of map and reduce tasks, so the task count is capped.
# Above the cap, each task processes multiple groups.
MOST_TASKS = 100_000

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream the batches of each partition through ``func``."""
    build_batch = _make_batch_builder(rows.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, func(batches))
        _release_free_memory()

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to batches containing a few megabytes of ``text``, or one oversized text."""

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in _batch_slices(batch["text"]):
                yield from func(batch[chunk])

    return map_partitions(rows, apply_in_chunks, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    num_groups: int,
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must bound the group size."""
    build_batch = _make_batch_builder(rows.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(build_batch(func(group.drop_columns("task"))))

    return (
        repartition_groups(rows, key, num_groups)
        .groupBy("task", key)
        .applyInArrow(process_group, schema)
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    num_groups: int,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by ``key``."""
    build_batch = _make_batch_builder(left.sparkSession, schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.table(
            build_batch(
                func(left_group.drop_columns("task"), right_group.drop_columns("task"))
            )
        )

    left, right = (
        repartition_groups(df, key, num_groups).groupBy("task", key)
        for df in (left, right)
    )
    return left.cogroup(right).applyInArrow(process_cogroup, schema)


def repartition_groups(rows: DataFrame, key: str, num_groups: int) -> DataFrame:
    """Repartition roughly ``num_groups`` groups evenly and add the partition id as ``task``.

    Keys in ``[0, num_groups)`` are assigned round-robin: hash partitioning would leave a third of
    the partitions empty and give others five groups. All other keys are hash partitioned.
    """
    num_partitions = min(num_groups, MOST_TASKS)
    partition_key = when(col(key).between(0, num_groups - 1), col(key)).otherwise(
        xxhash64(key)
    )
    assigned_df = rows.withColumn(
        "task", pmod(partition_key, lit(num_partitions)).cast("int")
    )
    return assigned_df.repartitionById(num_partitions, "task")


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to a few megabytes of strings at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[chunk]) for chunk in _batch_slices(texts)]
        )
        _release_free_memory()
        return results

    ship_library(SparkSession.active())
    return arrow_udf(apply_in_chunks, return_type)


def ship_library(spark: SparkSession) -> None:
    """Ship this package to executors once per application, so it need not be installed there."""
    context = spark.sparkContext
    package_dir = Path(tabpodium.__file__).parent
    if context in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    path = f"{get_shared_folder(spark)}/{make_unique_name(package_dir.name)}.zip"
    publish_file(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_library.add(context)


def task_count(spark: SparkSession, amount: float, per_task: int) -> int:
    """Return a task count that keeps each task's load below ``per_task`` and uses every core."""
    return max(int(amount // per_task) + 1, spark.sparkContext.defaultParallelism)


def _release_free_memory() -> None:
    """Release unused Arrow memory so reused Python workers do not retain their peak allocations."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _batch_slices(texts: pa.Array) -> Iterator[slice]:
    return even_slices(pc.binary_length(texts).to_numpy(), TEXT_BYTES_PER_BATCH)


def _make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_array(values: Any, dtype: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return lambda columns: pa.record_batch(
        list(map(to_array, columns, arrow_schema.types)), arrow_schema
    )
