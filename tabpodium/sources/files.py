"""Folder and small-file utilities for any file system that Spark can access.

Files are never overwritten. Data is written to a uniquely named folder and committed by publishing
a small JSON manifest that points to it, so an interrupted job exposes no partial output.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def make_unique_name(prefix: str) -> str:
    """Return a file or folder name with a random suffix, unique across attempts."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may go without the setting and gets a temporary
    folder. Afterwards ``DataFrame.checkpoint`` and MLlib's own checkpoints work as well.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tabpodium-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Return ``folder`` if given, otherwise a unique path under the shared folder."""
    return folder or f"{get_shared_folder(spark)}/{make_unique_name('tabpodium')}"


@contextmanager
def scratch_folder(spark: SparkSession, inside: str | None = None) -> Iterator[str]:
    """Create a temporary folder for intermediate tables and delete it on exit.

    The folder gets a unique name under ``inside``, which defaults to the shared folder.
    """
    folder = f"{inside or get_shared_folder(spark)}/{make_unique_name('tabpodium')}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if ``path`` resolves to another URI scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def compute_input_digest(df: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the DataFrame's input files."""
    spark = df.sparkSession
    names_by_folder = defaultdict(set)
    file_stats = []
    for uri in df.inputFiles():
        folder, _, name = unquote(uri).rpartition("/")
        names_by_folder[folder].add(name)
    for folder, names in names_by_folder.items():
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        for status in fs.listStatus(hadoop_path):
            if (name := status.getPath().getName()) in names:
                file_stats.append(
                    (folder, name, status.getLen(), status.getModificationTime())
                )
    return hashlib.sha256(json.dumps(sorted(file_stats)).encode()).hexdigest()


def read_published_documents(spark: SparkSession, folder: str) -> list[Any]:
    """Read all published JSON documents in a folder, or return an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [
        read_document(spark, f"{folder}/{name}")
        for name in names
        if name.endswith(".json")
    ]


def read_document(spark: SparkSession, path: str) -> Any:
    """Read one JSON document."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def publish_document(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically create a JSON document."""
    publish_file(spark, path, json.dumps(document).encode() + b"\n")


def publish_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/{make_unique_name('.draft')}"
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
