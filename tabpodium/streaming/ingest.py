"""Streaming ingestion into the training table."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tabpodium.operators.normalization import convert_by_type
from tabpodium.streaming.job import StreamJob


@dataclass
class Ingest(StreamJob):
    """Convert typed records, such as those from ``stream_csv``, fill missing values and append.

    Spark's file sink logs the files of each committed batch, giving exactly-once output.
    """

    # The schema cannot be inferred from files until the first record is written.
    _schema: StructType | None = field(default=None, init=False)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Build a writer that appends to the Parquet table ``<folder>/table``."""
        converted_df = convert_by_type(records)
        self._schema = converted_df.schema
        return converted_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )

    def result(self) -> DataFrame:
        """Return all ingested records."""
        return self.spark.read.load(f"{self.folder}/table", "parquet", self._schema)
