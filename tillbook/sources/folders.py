"""Hadoop FileSystem helpers and scratch storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_BLOCK_FOLDER: ContextVar[str | None] = ContextVar("block_folder", default=None)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file or folder is replaced or grows."""
    file_system, hadoop_path = _resolve(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return f"{status.getPath().toString()} {status.getModificationTime()} {size_in_bytes(spark, path)}"


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it for input files."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It cannot be partially written, so it safely records completion."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.createNewFile(hadoop_path)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillbook-")
        _remove_at_exit(spark, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder scoped to the enclosing `freeing_scratch` block, or otherwise to the application."""
    parent = _BLOCK_FOLDER.get()
    folder = f"{parent or get_checkpoint_folder(spark)}/tillbook-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    if parent is None:
        _remove_at_exit(spark, folder)
    return folder


@contextmanager
def freeing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, so they do not accumulate across steps.

    Data needed after the block must be written elsewhere. Only the folder created here is deleted.
    """
    folder = create_scratch_folder(spark)
    file_system, hadoop_path = _resolve(spark, folder)
    token = _BLOCK_FOLDER.set(folder)
    try:
        yield
    finally:
        _BLOCK_FOLDER.reset(token)
        if file_system.delete(hadoop_path, True):
            file_system.cancelDeleteOnExit(hadoop_path)


def _remove_at_exit(spark: SparkSession, folder: str) -> None:
    """Register a folder for deletion on exit. Use only for uniquely named folders this application just created."""
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.deleteOnExit(hadoop_path)


def output_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if the folder is non-empty and is not an output of this library.

    Output folders are identified by a hidden sibling marker file, created before the first write.
    """
    spark = rows.sparkSession
    parent, _, name = qualified_path(spark, folder).rpartition("/")
    marker = f"{parent}/.{name}.tillbook"
    if not exists(spark, marker):
        if list_names(spark, folder):
            raise FileExistsError(
                f"{folder} holds files that are not an earlier output"
            )
        write_marker(spark, marker)
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def publish(rows: DataFrame, folder: str, partition_by: str | None = None) -> DataFrame:
    """Write rows to a folder as Parquet, overwriting any previous output, and read them back."""
    output_writer(rows, folder).parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def spooled(rows: DataFrame) -> DataFrame:
    """Materialise rows as a scratch Parquet table, so later steps get accurate size statistics and pruned scans."""
    folder = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialise rows as a reliable checkpoint. Cheaper than `spooled` for a summary that is reread in full."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()
