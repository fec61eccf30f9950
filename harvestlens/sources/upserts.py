"""A keyed table whose upserts and lookups access only the affected buckets.

Rows are hash-partitioned into buckets. A batch writes a part, ``batch-N/bucket=K``, for each bucket
it changes. A bucket with too many parts is compacted into ``batch-N.merged/bucket=K``, and the old
parts are retired.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from harvestlens.session import estimate_num_partitions, get_default_num_partitions
from harvestlens.sources import folders
from harvestlens.sources.outputs import Outputs, Table

# Batch ID column. Its metadata stores the table's keys, ordering columns and bucket count.
_BATCH_COLUMN = "_batch"
_SCHEMA_FILE = "_schema"
_BUCKET, _MERGED = "bucket", ".merged"


def format_batch_name(batch_id: int) -> str:
    """Return a zero-padded directory name that sorts in batch ID order."""
    return f"batch-{batch_id:010d}"


def read_upserts(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of an ``UpsertTable`` maintained by another job."""
    return _read_latest_rows(
        spark, path, _read_stored_schema(spark, path), _list_parts(spark, path)
    )


class UpsertTable:
    """A merge-on-read table: batches append changed rows, and reads return the latest row per key.

    The bucket count is fixed to the session's shuffle partition count when the table is created.

    Args:
        bucket_by: Key columns used for bucketing and lookups. Defaults to all key columns.
        max_parts: Number of parts at which a bucket is compacted.
        latest_by: Columns that determine the latest row per key, regardless of batch order. The
            highest values win and nulls rank lowest. If set, a batch may contain duplicate keys.
    """

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
        max_parts: int = 16,
        latest_by: Sequence[str] = (),
    ):
        self._spark = outputs.spark
        self._path = outputs.path(f"{name}.upserts")
        self._bucket_by = bucket_by or keys
        self._max_parts = max_parts
        if not folders.exists(self._spark, f"{self._path}/{_SCHEMA_FILE}"):
            num_buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
            metadata = {
                "keys": [*keys],
                "buckets": num_buckets,
                "latest_by": [*latest_by],
            }
            batch_field = StructField(_BATCH_COLUMN, LongType(), metadata=metadata)
            schema_json = StructType([*schema, batch_field]).json()
            folders.write_text_atomic(
                self._spark, f"{self._path}/{_SCHEMA_FILE}", schema_json
            )
        self._schema = _read_stored_schema(self._spark, self._path)
        self._parts = _list_parts(self._spark, self._path)

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch idempotently and return its written rows.

        Without ``latest_by``, the batch must have at most one row per key.
        """
        if order_by := _get_latest_first_order(self._schema):
            return self._apply(batch_id, lambda: self._first_per_key(df, *order_by))
        return self._apply(batch_id, lambda: self._dealt(df))

    def insert_new(
        self, df: DataFrame, existing_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Idempotently insert one row per key not in ``existing_df`` and return those rows.

        ``existing_df`` may be any subset of the table that includes all rows for the batch's keys.
        """

        def select_new_rows() -> DataFrame:
            combined = df.withColumn("_is_new", F.lit(True)).unionByName(
                existing_df.withColumn("_is_new", F.lit(False))
            )
            return (
                self._first_per_key(combined, F.asc("_is_new"))
                .filter("_is_new")
                .drop("_is_new")
            )

        return self._apply(batch_id, select_new_rows)

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch. The result is valid until the next one."""
        return self._read(self._parts)

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows of only the buckets that the rows of ``keys_df`` hash to."""
        bucket_ids = keys_df.select(self._bucket()).distinct().collect()
        return self._read(f"{_BUCKET}={bucket_id}" for (bucket_id,) in bucket_ids)

    def _read(self, buckets: Iterable[str]) -> DataFrame:
        parts = {bucket: self._parts.get(bucket, []) for bucket in buckets}
        return _read_latest_rows(self._spark, self._path, self._schema, parts)

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(*self._bucket_by),
            self._schema[_BATCH_COLUMN].metadata["buckets"],
        )

    def _part(self, name: str) -> Table:
        return Table(self._spark, f"{self._path}/{name}")

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_BUCKET, self._bucket()).hint("rebalance", _BUCKET)

    def _first_per_key(self, df: DataFrame, *order_by: Column) -> DataFrame:
        """Deduplicate by key and partition for writing with a single shuffle and sort.

        Range partitioning on bucket and key spreads a large bucket across multiple tasks.
        """
        key_cols = [_BUCKET, *self._schema[_BATCH_COLUMN].metadata["keys"]]
        num_partitions = max(
            estimate_num_partitions(df), get_default_num_partitions(self._spark)
        )
        # Exclude floating-point keys: the window normalizes them, which would add a second shuffle.
        range_cols = [
            name
            for name in key_cols
            if dict(df.dtypes).get(name) not in ("float", "double")
        ]
        bucketed_df = df.withColumn(_BUCKET, self._bucket()).repartitionByRange(
            num_partitions, *range_cols
        )
        return _get_first_row_per_key(bucketed_df, key_cols, order_by)

    def _apply(
        self, batch_id: int, build_bucketed_df: Callable[[], DataFrame]
    ) -> DataFrame:
        name = format_batch_name(batch_id)
        if self._part(name).location():
            # Spark commits the state of a replayed batch only if its rows are recomputed.
            build_bucketed_df().write.format("noop").mode("append").save()
        else:
            # Only the last batch can be replayed, so earlier batches are safe to compact.
            self._merge_full_buckets(format_batch_name(batch_id - 1) + _MERGED)
            self._write(name, build_bucketed_df(), batch_id)
            # Retire the old parts last, since the batch may read from them.
            self._retire_merged_parts()
        written_parts = {
            bucket: [name] for bucket, parts in self._parts.items() if name in parts
        }
        return _read_latest_rows(self._spark, self._path, self._schema, written_parts)

    def _write(self, name: str, bucketed_df: DataFrame, batch_id: int) -> None:
        output_df = bucketed_df.withColumn(
            _BATCH_COLUMN, F.lit(batch_id).cast("bigint")
        )
        entries = self._part(name).write(output_df, partition_by=[_BUCKET])
        buckets = [entry for entry in entries if entry.startswith(_BUCKET)]
        for bucket in buckets:
            self._parts[bucket].append(name)
        if not buckets:
            self._part(name).retire()

    def _merge_full_buckets(self, name: str) -> None:
        full_buckets = [
            bucket
            for bucket, parts in self._parts.items()
            if len(_get_active_parts(parts)) >= self._max_parts
        ]
        if full_buckets and not self._part(name).location():
            # Use batch ID -1 so that every later batch has a higher ID than the compacted rows.
            self._write(name, self._dealt(self._read(full_buckets)), -1)

    def _retire_merged_parts(self) -> None:
        active = {
            bucket: _get_active_parts(parts) for bucket, parts in self._parts.items()
        }
        in_use = {part for parts in active.values() for part in parts}
        stale = [
            (part, bucket)
            for bucket in active
            for part in self._parts[bucket]
            if part not in active[bucket]
        ]
        for part in {part for part, _ in stale} - in_use:
            self._part(part).retire()
        for part, bucket in stale:
            if part in in_use:
                self._part(part).retire(bucket)
        self._parts.update(active)


def _read_stored_schema(spark: SparkSession, path: str) -> StructType:
    return StructType.fromJson(
        json.loads(folders.read_text_file(spark, f"{path}/{_SCHEMA_FILE}"))
    )


def _list_parts(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Map each bucket directory name to the batch directories containing it, oldest first."""
    bucket_dirs = folders.glob_paths(spark, f"{path}/batch-*/{_BUCKET}=*")
    parts = defaultdict(list)
    for name, bucket in sorted(
        bucket_dir.split("/")[-2:] for bucket_dir in bucket_dirs
    ):
        parts[bucket].append(name)
    return parts


def _get_active_parts(parts: list[str]) -> list[str]:
    """Return a bucket's parts from its latest compaction onward, or all if never compacted."""
    return parts[
        max((i for i, name in enumerate(parts) if name.endswith(_MERGED)), default=0) :
    ]


def _read_latest_rows(
    spark: SparkSession, path: str, schema: StructType, parts: dict[str, list[str]]
) -> DataFrame:
    active = {bucket: _get_active_parts(names) for bucket, names in parts.items()}
    paths = [
        f"{path}/{name}/{bucket}" for bucket, names in active.items() for name in names
    ]
    df = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)
    if any(len(names) > 1 for names in active.values()):
        order_by = [*_get_latest_first_order(schema), F.desc(_BATCH_COLUMN)]
        df = _get_first_row_per_key(
            df, schema[_BATCH_COLUMN].metadata["keys"], order_by
        )
    return df.drop(_BATCH_COLUMN)


def _get_latest_first_order(schema: StructType) -> list[Column]:
    return [
        F.desc_nulls_last(name)
        for name in schema[_BATCH_COLUMN].metadata.get("latest_by", ())
    ]


def _get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
