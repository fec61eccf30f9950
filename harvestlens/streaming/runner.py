"""Utilities for reading landing directories as streams and processing them in micro-batches."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from posixpath import split

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harvestlens.sources import folders, schemas
from harvestlens.sources.inputs import locate_table, read_table, require_columns
from harvestlens.sources.outputs import Outputs
from harvestlens.sources.upserts import UpsertTable


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and file source options for a streaming job.

    Attributes:
        bytes_per_batch: Maximum input bytes per batch. Ignored if ``files_per_batch`` is set.
        files_per_batch: Maximum input files per batch, or 0 for no file limit.
        poll_interval: Trigger interval for a long-running job, such as '5 minutes'. If empty,
            the job processes the available files and returns.
        files_expire: Whether old files are expected to be deleted from the landing directory.
            If false, a missing file is treated as a replaced table and fails the job.
    """

    bytes_per_batch: int = 16 * 1024**3
    files_per_batch: int = 0
    poll_interval: str = ""
    files_expire: bool = False


CATCH_UP = StreamOptions()


def current_batch_timestamp() -> Column:
    """Return the start time of the current micro-batch, which is stable across replays."""
    return F.current_timestamp()


class StreamRun:
    """A single run of the streaming query that maintains the table ``name``.

    Streaming state is valid only for the inputs it was built from: a replaced table would look
    like new files and be double-counted. A fingerprint of each input is therefore stored next to
    the checkpoint and validated at startup. Landing directories are rechecked before every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        name: str,
        options: StreamOptions,
    ):
        self.outputs = Outputs(spark, output_dir)
        self._spark = spark
        self._name = name
        self._options = options
        self._landing_folders: dict[str, str] = {}

    def arriving(
        self, data_dir: str, table: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read a table's existing and future Parquet files as a stream with an explicit schema."""
        file_format, path = locate_table(self._spark, data_dir, table)
        if file_format != "parquet":
            raise ValueError(
                f"Only Parquet files can be read as a stream, which {path} is not"
            )
        if schema is None:
            schema = schemas.TABLES[table]
            require_columns(self._spark, path, schema.names)
        self.depends_on(f"{table}.folder", folders.qualify_path(self._spark, path))
        self._landing_folders[table] = path

        reader = self._spark.readStream.schema(schema)
        if self._options.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._options.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self._options.bytes_per_batch)
        # Moved files keep their original modification time and must not be skipped as too old.
        reader = reader.option("maxFileAge", "36500d")
        # A glob pattern lets the file source accept a single file as well as a directory.
        parent, basename = split(path)
        return reader.parquet(f"{parent}/{{{basename}}}")

    def fixed(self, data_dir: str, table: str) -> DataFrame:
        """Read a static table that must not change for the lifetime of the stream."""
        self.depends_on_files(table, locate_table(self._spark, data_dir, table)[1])
        return read_table(self._spark, data_dir, table)

    def depends_on(self, input_name: str, value: object) -> None:
        """Fail if the stream was first started with a different value for this input."""
        self.outputs.claim(f"{self._name}.inputs/{input_name}", f"{input_name} {value}")

    def depends_on_files(self, input_name: str, path: str) -> None:
        """Fail if files at ``path`` were replaced or added since the stream was first started."""
        self._require_not_replaced(input_name, path)
        self.depends_on(
            f"{input_name}.bytes", folders.get_total_bytes(self._spark, path)
        )

    def each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], object]
    ) -> None:
        """Call ``handler`` with each batch's new or updated rows and its batch ID.

        The last batch may be replayed after a restart, so ``handler`` must be idempotent.
        Its scratch space is freed after every batch.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._check_landing_folders()
            with folders.short_lived_scratch(self._spark):
                handler(batch_df, batch_id)

        self._check_landing_folders()
        writer = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", self.outputs.path(f"{self._name}.checkpoint"))
            .foreachBatch(process_batch)
        )
        if self._options.poll_interval:
            writer = writer.trigger(processingTime=self._options.poll_interval)
        else:
            writer = writer.trigger(availableNow=True)
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def maintain(self, stream: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert each batch of a stream into the run's table, and return that table."""
        table = UpsertTable(self.outputs, self._name, stream.schema, keys)
        self.each_batch(stream, table.upsert)
        return table.read()

    def _check_landing_folders(self) -> None:
        if not self._options.files_expire:
            for table, path in self._landing_folders.items():
                self._require_not_replaced(table, path)

    def _require_not_replaced(self, input_name: str, path: str) -> None:
        """Fail if the table was replaced. That changes every file, so tracking one is enough."""
        marker_path = self.outputs.path(f"{self._name}.inputs/{input_name}.file")
        if marker_json := folders.read_text_file(self._spark, marker_path):
            tracked = folders.DataFile(*json.loads(marker_json))
            if folders.find_first_data_file(self._spark, tracked.path) != tracked:
                raise ValueError(
                    f"{path} was replaced after the stream had read it: {tracked.path} is gone or "
                    f"changed. Use a new output folder in place of {self.outputs.folder}"
                )
        elif first_file := folders.find_first_data_file(self._spark, path):
            folders.write_text_atomic(self._spark, marker_path, json.dumps(first_file))
