"""Hadoop file system utilities and scratch directory management."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_TEMP_SCRATCH_DIRS: ContextVar[list | None] = ContextVar(
    "short_lived_scratch", default=None
)


class DataFile(NamedTuple):
    """A file path, with the size and modification time that identify the file's version."""

    path: str
    size: int
    modified: int


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as it appears in listings."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def find_first_data_file(spark: SparkSession, path: str) -> DataFile | None:
    """Return the first file at or under ``path`` that Spark would read, or None if not found."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    for status in fs.listStatus(hadoop_path):
        entry_path = status.getPath()
        if entry_path.getName().startswith(("_", ".")):
            continue
        if status.isFile():
            return DataFile(
                entry_path.toString(), status.getLen(), status.getModificationTime()
            )
        if nested_file := find_first_data_file(spark, entry_path.toString()):
            return nested_file
    return None


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_parquet_column_names(spark: SparkSession, path: str) -> list[str]:
    """Read column names from a Parquet footer. Unlike schema inference, this runs no Spark job."""
    _, hadoop_path = _resolve(spark, path)
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    reader = parquet.ParquetFileReader.open(input_file)
    try:
        schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(i) for i in range(schema.getFieldCount())]
    finally:
        reader.close()


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` bytes from the start of a file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    (fs, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def delete_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Use only for paths the caller created in the current run."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="harvestlens-")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory. It is deleted on application exit."""
    path = f"{get_shared_dir(spark)}/harvestlens-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (scratch_dirs := _TEMP_SCRATCH_DIRS.get()) is not None:
        scratch_dirs.append(path)
    return path


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created within the block."""
    scratch_dirs: list[str] = []
    token = _TEMP_SCRATCH_DIRS.set(scratch_dirs)
    try:
        yield
    finally:
        _TEMP_SCRATCH_DIRS.reset(token)
        for path in scratch_dirs:
            delete_owned_path(spark, path)


def materialize(df: DataFrame, **parquet_options: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so it is not recomputed on reuse.

    The Parquet copy survives executor loss, truncates the lineage and supports column pruning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.options(**parquet_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete its intermediate scratch directories."""
    path = f"{create_scratch_dir(spark)}/rows"
    with short_lived_scratch(spark):
        df = build_fn()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
