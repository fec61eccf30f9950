"""Output tables at fixed paths that are never left partially updated by an interrupted job.

A table is a plain directory of Parquet or CSV files, readable by any tool. New data is staged in
a sibling ``_versions`` directory and swapped in with two renames. The previous version is then
deleted if the current application run wrote it. Versions from earlier runs are never deleted: they
are archived in ``_versions`` under a name containing ``superseded``.
"""

import uuid
from collections.abc import Callable, Sequence
from posixpath import basename, dirname

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from harvestlens.sources import folders
from harvestlens.sources.csv_files import create_csv_writer, read_csv

# Commit marker file. The first line is the write ID, followed by one line per directory entry.
MANIFEST = "_manifest"
VERSIONS = "_versions"

# Entries written by the current run, keyed by write ID. No other table entries are ever deleted.
_WRITTEN: dict[str, set[str]] = {}


class Table:
    """A Parquet table that is fully overwritten on each write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._aside = f"{dirname(path)}/{VERSIONS}/{basename(path)}"
        self._previous = f"{self._aside}.previous"

    def location(self) -> str | None:
        """Return the directory of the current version, or None if no write has been committed.

        This is ``path`` unless a job was interrupted between the two renames.
        """
        candidates = (self.path, self._previous)
        return next(
            (p for p in candidates if folders.exists(self.spark, f"{p}/{MANIFEST}")),
            None,
        )

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame is valid until the table is overwritten."""
        location = self.location()
        if location is None:
            raise FileNotFoundError(f"{self.path} holds no finished table")
        return self._load(location)

    def write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> list[str]:
        """Overwrite the table with ``rows`` and return the names of the entries written.

        Raises:
            FileExistsError: If the path exists but is not a table written by this library.
        """
        spark = self.spark
        path_exists = folders.exists(self.spark, self.path)
        if path_exists and self.location() != self.path:
            raise FileExistsError(
                f"{self.path} is not the output of a job, and is not replaced"
            )
        write_id = uuid.uuid4().hex
        staging_dir = f"{self._aside}.unfinished-{write_id}"
        try:
            self._writer(rows).save(
                staging_dir, mode="errorifexists", partitionBy=list(partition_by)
            )
        except Exception:
            folders.delete_owned_path(spark, staging_dir)
            raise
        entries = folders.list_dir(spark, staging_dir)
        folders.write_text_atomic(
            spark, f"{staging_dir}/{MANIFEST}", "\n".join([write_id, *entries])
        )
        _WRITTEN[write_id] = {MANIFEST, *entries}

        if path_exists:
            self._retire_previous()
            folders.move(spark, self.path, self._previous)
        folders.move(spark, staging_dir, self.path)
        self._retire_previous()
        return entries

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and read back the written data."""
        self.write(rows)
        self.schema = rows.schema
        return self._load(self.path)

    def read_or(self, fallback_df: DataFrame) -> DataFrame:
        """Read the table, or return ``fallback_df`` if no write has been committed."""
        return self.read() if self.location() else fallback_df

    def read_or_build(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, building and writing it first if no write has been committed."""
        return self.read() if self.location() else self.replace(build_fn())

    def retire(self, partition: str | None = None) -> None:
        """Delete or archive the table, or one of its partition directories."""
        write_id, *_ = self._manifest(self.path)
        if partition:
            self._discard(f"{self.path}/{partition}", {partition}, write_id)
        else:
            self._discard(
                self.path, set(folders.list_dir(self.spark, self.path)), write_id
            )
            _WRITTEN.pop(write_id, None)

    def _retire_previous(self) -> None:
        """Delete or archive the previous version. Externally added files keep their path."""
        if not folders.exists(self.spark, self._previous):
            return
        write_id, *manifest_entries = self._manifest(self._previous)
        owned_entries = {MANIFEST, *manifest_entries}
        if manifest_entries:
            for name in (
                set(folders.list_dir(self.spark, self._previous)) - owned_entries
            ):
                folders.move(
                    self.spark, f"{self._previous}/{name}", f"{self.path}/{name}"
                )
        self._discard(self._previous, owned_entries, write_id)
        _WRITTEN.pop(write_id, None)

    def _discard(self, path: str, entries: set[str], write_id: str) -> None:
        if write_id in _WRITTEN and entries <= _WRITTEN[write_id]:
            folders.delete_owned_path(self.spark, path)
        else:
            folders.move(
                self.spark, path, f"{self._aside}.superseded-{uuid.uuid4().hex}"
            )

    def _manifest(self, path: str) -> list[str]:
        return (folders.read_text_file(self.spark, f"{path}/{MANIFEST}") or "").split(
            "\n"
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("parquet")

    def _load(self, location: str) -> DataFrame:
        return self.spark.read.load(location, format="parquet", schema=self.schema)


class CsvTable(Table):
    """A directory of CSV files with headers that is fully overwritten on each write."""

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return create_csv_writer(rows)

    def _load(self, location: str) -> DataFrame:
        return read_csv(self.spark, location, self.schema)


class BatchTable:
    """An append-only Parquet table of named batches. Appends are atomic and idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def batches(self) -> dict[str, str]:
        """Return a mapping of committed batch names to their directories, sorted by name."""
        manifests = folders.glob_paths(self.spark, f"{self.path}/*/{MANIFEST}")
        return {basename(batch_dir): batch_dir for batch_dir in map(dirname, manifests)}

    def append(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Build and append a batch unless it exists, and return it. Columns are matched by name."""
        batch = Table(self.spark, f"{self.path}/{name}", self.schema)
        return batch.read_or_build(lambda: build_fn().select(*self.schema.names))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.spark.read.schema(self.schema).parquet(*self.batches().values())


class Outputs:
    """A job's output directory. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or folders.create_scratch_dir(spark)

    def path(self, name: str) -> str:
        """Return the path of an entry in the output directory."""
        return f"{self.folder}/{name}"

    def unused_path(self, name: str) -> str:
        """Return an entry's path, raising if it exists. Call before processing to fail fast."""
        if folders.exists(self.spark, self.path(name)):
            raise FileExistsError(f"{self.path(name)} already exists")
        return self.path(name)

    def claim(self, name: str, fingerprint: str) -> None:
        """Record a resumable job's input fingerprint, raising if it differs from the stored one."""
        stored_fingerprint = folders.read_text_file(self.spark, self.path(name))
        if stored_fingerprint is None:
            folders.write_text_atomic(self.spark, self.path(name), fingerprint)
        elif stored_fingerprint != fingerprint:
            raise ValueError(
                f"{self.folder} holds the work of another run, so use a new output folder. "
                f"It was begun with {stored_fingerprint}, and this run has {fingerprint}"
            )

    def table(self, name: str) -> Table:
        """Return the named Parquet table. Downstream jobs can use this directory as input."""
        return Table(self.spark, self.path(f"{name}.parquet"))

    def csv(self, name: str, schema: StructType | None = None) -> CsvTable:
        """Return the named CSV table."""
        return CsvTable(self.spark, self.path(f"{name}.csv"), schema)

    def batches(self, name: str, schema: StructType) -> BatchTable:
        """Return the named append-only batch table."""
        return BatchTable(self.spark, self.path(f"{name}.batches"), schema)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and its CSV export, and return the written data."""
        written_df = self.table(name).replace(rows)
        self.csv(name).write(written_df)
        return written_df
