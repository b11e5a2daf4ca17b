"""Tests for CSV files, versioned tables and the shared folder."""

from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tabpodium.sources import files


def write_csv_folder(tmp_path, *file_contents):
    folder = tmp_path / "csv"
    folder.mkdir()
    for index, content in enumerate(file_contents):
        (folder / f"{index}.csv").write_text(content)
    return str(folder)


def test_publish_document_does_not_overwrite_existing_file(spark, folder):
    files.publish_document(spark, f"{folder}/a.json", {"text": "🚢"})
    with pytest.raises(FileExistsError):
        files.publish_document(spark, f"{folder}/a.json", {})
    assert files.read_published_documents(spark, folder) == [{"text": "🚢"}]


def test_scratch_folder_cleanup_preserves_shared_folder(spark):
    with files.scratch_folder(spark) as scratch_dir:
        assert files.exists(spark, scratch_dir)
    assert not files.exists(spark, scratch_dir)
    assert Path(scratch_dir).parent == Path(files.get_shared_folder(spark))
    assert files.exists(spark, files.get_shared_folder(spark))
