"""Extract files from an archive table to a filesystem."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.runtime import create_work_folder
from starloom.sources.datasets import read_table
from starloom.storage.folder import Folder


def unpack(archive: DataFrame, folder: Folder) -> Folder:
    """Write each ``file_text`` as UTF-8 to its ``file_path`` under ``folder``, from the executors.

    Spark's writers generate their own file names, so tasks use the PyArrow filesystem API instead.
    """
    root_uri = folder.make().uri()

    # Self-contained so that executors do not need this package installed.
    def write_files(rows) -> None:
        import posixpath
        import uuid

        from pyarrow.fs import FileSystem

        fs, root = FileSystem.from_uri(root_uri)
        for file_path, file_text in rows:
            path = posixpath.normpath(posixpath.join(root, file_path))
            if not path.startswith(f"{root}/"):
                raise ValueError(f"archived path {file_path!r} lies outside the folder")
            fs.create_dir(posixpath.dirname(path))
            # Write to a temp file first so a retried or speculative task never exposes a partial file.
            temp_path = posixpath.join(root, f"_draft-{uuid.uuid4().hex}")
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(file_text.encode("utf-8"))
            fs.move(temp_path, path)

    archive.select("file_path", "file_text").foreachPartition(write_files)
    return folder


def unpack_csv_files(spark: SparkSession, data_dir: str) -> Folder:
    """Extract the ``csv_files`` table in ``data_dir`` to a new work folder."""
    return unpack(
        read_table(spark, data_dir, "csv_files"), create_work_folder(spark, "csv")
    )
