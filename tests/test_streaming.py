"""Streaming jobs match the batch result regardless of arrival order and recover after a restart."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from harvestlens.catalog import all_jobs
from harvestlens.plans.downloads.reshape import reshape_crops
from harvestlens.sources import folders
from harvestlens.sources.inputs import read_table
from harvestlens.sources.outputs import Outputs
from harvestlens.sources.upserts import UpsertTable, read_upserts
from harvestlens.streaming.production import (
    stream_production_change,
    stream_reshape_crops,
)
from harvestlens.streaming.runner import StreamOptions, StreamRun
from harvestlens.streaming.weather import (
    stream_feed_daily_counts,
    stream_rainfall_status,
)
from tests.helpers import (
    make_arrow_table,
    assert_rows,
    configured,
    collect_rows,
    write_tables,
)
from tests.odd_rows import make_edge_case_tables

STREAMED_TABLES = {
    "stream_weather_pages": ["weather_pages"],
    "stream_latest_readings": ["station_readings"],
    "stream_feed_daily_counts": ["station_readings"],
    "stream_rainfall_status": ["weather"],
    "stream_reshape_crops": ["crops_raw"],
    "stream_production_change": ["crops", "livestock"],
    "stream_item_support": ["crops", "livestock"],
    "stream_model_update": ["training_transactions"],
    "stream_income_scoring": ["training_transactions"],
}
INPUTS_OF_OTHER_JOBS = {
    "stream_weather_pages": "weather",
    "stream_reshape_crops": "crops",
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def append_input_file(data_dir, table_name, rows):
    """Append a Parquet file to a table, replacing a single-file table with a directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    if table_dir.is_file():
        table_dir.unlink()
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), table_dir / "_landing")
    (table_dir / "_landing").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def remove_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    (commits_dir,) = output_dir.glob("*.checkpoint/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_every_stream_is_covered():
    assert {
        name for name in all_jobs() if name.startswith("stream_")
    } == STREAMED_TABLES.keys()


def test_late_arriving_year_rewrites_only_that_year_and_the_next(spark, tmp_path):
    append_input_file(tmp_path, "livestock", [])
    append_input_file(
        tmp_path, "crops", [("Aland", year, "Mace", 5.0) for year in (2000, 2002, 2003)]
    )
    stream_production_change(spark, str(tmp_path), str(tmp_path / "out"))
    append_input_file(tmp_path, "crops", [("Aland", 2001, "Mace", 9.0)])
    flags_df = stream_production_change(spark, str(tmp_path), str(tmp_path / "out"))

    assert_rows(
        flags_df.select("year", "change"), [(2000, 0), (2001, 1), (2002, 0), (2003, 1)]
    )
    written_rows = [
        row for file in flags_df.inputFiles() for row in pq.read_table(file).to_pylist()
    ]
    assert sorted(row["year"] for row in written_rows) == [2000, 2001, 2002, 2002, 2003]


def test_polling_stream_runs_until_stopped(spark, tmp_path):
    append_input_file(tmp_path, "weather", [("Aland", 2001, None, 300.0)])
    options = StreamOptions(poll_interval="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_rainfall_status, spark, str(tmp_path), options=options
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_input_file(tmp_path, "weather", [("Aland", 2000, None, 100.0)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows(future.result(), [("Aland", 2, 2001, 1.0, "normal")])


@pytest.mark.parametrize(
    ("name", "table"),
    [(name, tables[-1]) for name, tables in STREAMED_TABLES.items()]
    + [("stream_weather_pages", "location_codes"), ("stream_model_update", "gdp")],
)
def test_rejects_replaced_input_to_avoid_double_counting(spark, tmp_path, name, table):
    data_dir = write_tables(tmp_path / "in")
    (tmp_path / f"in/{table}.parquet").unlink(missing_ok=True)
    upstream_table = Outputs(spark, data_dir).table(table)
    sample_dir = write_tables(
        tmp_path / "few", **{table: make_edge_case_tables().get(table, [])[:3]}
    )
    sample_df = read_table(spark, sample_dir, table)
    upstream_table.replace(sample_df)
    all_jobs()[name](spark, data_dir, str(tmp_path / "out"))
    upstream_table.replace(sample_df)
    with pytest.raises(ValueError, match=f"{table}.parquet was replaced"):
        all_jobs()[name](spark, data_dir, str(tmp_path / "out"))


def test_rejects_overwritten_files_and_changed_input_dir_but_allows_file_expiry(
    spark, tmp_path
):
    job_args = (spark, str(tmp_path), str(tmp_path / "out"))
    append_input_file(tmp_path, "weather", [("Aland", 2000, None, 100.0)])
    stream_rainfall_status(*job_args)
    append_input_file(tmp_path, "weather", [("Aland", 2001, None, 300.0)])
    pq.write_table(
        make_arrow_table("weather", []), tmp_path / "weather.parquet/1.parquet"
    )
    with pytest.raises(ValueError, match="was replaced"):
        stream_rainfall_status(*job_args)
    with pytest.raises(ValueError, match="another run"):
        stream_rainfall_status(spark, write_tables(tmp_path / "other"), job_args[2])
    status_df = stream_rainfall_status(*job_args, StreamOptions(files_expire=True))
    assert_rows(status_df, [("Aland", 2, 2001, 1.0, "normal")])


def test_corrected_value_replaces_original(spark, tmp_path):
    job_args = (spark, str(tmp_path), str(tmp_path / "out"))
    append_input_file(tmp_path, "livestock", [])
    for values_by_year in ({2000: 5.0, 2001: 7.0}, {2000: 9.0}):
        append_input_file(
            tmp_path,
            "crops",
            [("Aland", year, "Mace", x) for year, x in values_by_year.items()],
        )
        append_input_file(
            tmp_path,
            "weather",
            [("Aland", year, None, 10 - x) for year, x in values_by_year.items()],
        )
        flags_df = stream_production_change(*job_args)
        status_df = stream_rainfall_status(*job_args)
    assert_rows(
        flags_df.select("year", "production", "change"),
        [(2000, 9.0, 0), (2001, 7.0, 0)],
    )
    assert_rows(status_df, [("Aland", 2, 2001, 1.0, "normal")])


@pytest.mark.parametrize("prefix", ["", "Year"])
def test_year_columns_accept_any_prefix_and_are_all_required(spark, tmp_path, prefix):
    wide_table = make_arrow_table("crops_raw", make_edge_case_tables()["crops_raw"])
    wide_table = wide_table.rename_columns(
        [re.sub("^y", prefix, name) for name in wide_table.column_names]
    )
    pq.write_table(wide_table, tmp_path / "crops_raw.parquet")
    expected = collect_rows(reshape_crops(spark, str(tmp_path)))
    assert any(row[-1] for row in expected)
    assert_rows(stream_reshape_crops(spark, str(tmp_path)), expected)

    pq.write_table(
        wide_table.drop_columns(f"{prefix}1990"), tmp_path / "crops_raw.parquet"
    )
    with pytest.raises(ValueError, match="1990"):
        stream_reshape_crops(spark, str(tmp_path))


def test_feed_counts_use_single_jvm_scan_and_leave_no_temp_files(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_each_batch = StreamRun.each_batch

    def capture_plan(run, stream_df, handler):
        plans.append(stream_df._jdf.queryExecution().analyzed().toString())
        original_each_batch(run, stream_df, handler)

    day = datetime(2020, 3, 1)
    for values in ([1.0, 1.0, None], [1.0, 0.0], [None, -0.0, 2.0]):
        append_input_file(
            tmp_path,
            "station_readings",
            [("A", "s", day, "PRCP", "", x, day) for x in values],
        )
    monkeypatch.setattr(StreamRun, "each_batch", capture_plan)
    temp_files_before = folders.list_dir(spark, folders.get_shared_dir(spark))
    options = StreamOptions(files_per_batch=1)
    counts_df = stream_feed_daily_counts(
        spark, str(tmp_path), str(tmp_path / "out"), options
    )

    assert_rows(counts_df, [(date(2020, 3, 1), "A", 4, 1, 4)])
    assert re.findall("StreamingRelation |Python|Arrow|Pandas", plans[0]) == [
        "StreamingRelation "
    ]
    assert sorted(folders.list_dir(spark, folders.get_shared_dir(spark))) == sorted(
        temp_files_before
    )


def test_pages_are_repartitioned_before_parsing(spark, odd_dir, monkeypatch):
    streams = []
    monkeypatch.setattr(
        StreamRun,
        "each_batch",
        lambda run, stream_df, handler: streams.append(stream_df),
    )
    all_jobs()["stream_weather_pages"](spark, odd_dir)
    plan = streams[0]._jdf.queryExecution().analyzed().toString()
    assert re.findall("from_json|Repartition", plan) == ["from_json", "Repartition"]


def test_upserts_are_compacted_and_replayed_batch_is_ignored(spark, tmp_path):
    def make_batch(*rows):
        return spark.createDataFrame(rows, "key string, value int").coalesce(1)

    def open_table():
        return UpsertTable(
            Outputs(spark, str(tmp_path)),
            "t",
            make_batch().schema,
            ["key"],
            max_parts=2,
        )

    assert open_table().read().isEmpty()
    open_table().upsert(make_batch(("a", 1), ("b", 1), (None, 1)), 0)
    open_table().upsert(make_batch(("a", None), (None, 2)), 1)
    assert_rows(open_table().upsert(make_batch(("a", 99)), 1), [("a", None), (None, 2)])
    with configured(spark, {"spark.sql.shuffle.partitions": 5}):
        open_table().upsert(make_batch(("b", 3), ("c", 3)), 2)
    result_df = read_upserts(spark, f"{tmp_path}/t.upserts")
    assert_rows(result_df, [("a", None), ("b", 3), ("c", 3), (None, 2)])
    assert any(".merged" in file for file in result_df.inputFiles())


def test_key_lookup_reads_one_bucket_and_storage_is_bounded_after_many_batches(
    spark, tmp_path
):
    def make_batch(start, end, value):
        return spark.range(start, end, numPartitions=1).withColumn(
            "value", F.lit(value)
        )

    with configured(spark, {"spark.sql.shuffle.partitions": 8}):
        schema = make_batch(0, 0, 0).schema
        table = UpsertTable(
            Outputs(spark, str(tmp_path)), "t", schema, ["id"], max_parts=3
        )
    table.upsert(make_batch(0, 800, 0), 0)
    for batch_id in range(1, 71):
        table.upsert(make_batch(batch_id % 35, batch_id % 35 + 1, batch_id), batch_id)

    latest_by_key = {batch_id % 35: batch_id for batch_id in range(1, 71)}
    assert_rows(table.read(), [(key, latest_by_key.get(key, 0)) for key in range(800)])
    bucket_df = table.read_around(make_batch(7, 8, 0))
    assert (7, 42) in collect_rows(bucket_df) and bucket_df.count() < 800 / 6
    assert len({file.split("/")[-2] for file in bucket_df.inputFiles()}) == 1
    files = list(tmp_path.rglob("*.parquet"))
    assert (
        len(files) <= 8 * 3
        and sum(pq.read_metadata(f).num_rows for f in files) <= 800 + 8 * 2
    )


def test_feed_counts_do_not_use_state_store(spark, tmp_path):
    day = datetime(2020, 3, 1)
    output_dir = tmp_path / "out"
    for values in ([1.0, 1.0, None], [None, 1.0], [2.0]):
        rows = [
            ("A", "s", day, "PRCP", None, x, timestamp)
            for x in values
            for timestamp in (day, None)
        ]
        append_input_file(tmp_path, "station_readings", rows)
    options = StreamOptions(files_per_batch=1)
    counts_df = stream_feed_daily_counts(spark, str(tmp_path), str(output_dir), options)

    assert_rows(counts_df, [(day.date(), "A", 3, 1, 3), (None, "A", 3, 1, 3)])
    assert not list(output_dir.glob("*.checkpoint/state"))
    assert read_upserts(spark, f"{output_dir}/feed_readings.upserts").count() == 6


def test_upsert_batch_can_read_from_parts_being_compacted(spark, tmp_path):
    initial_df = spark.range(1).withColumn("value", F.lit(0))
    table = UpsertTable(
        Outputs(spark, str(tmp_path)), "t", initial_df.schema, ["id"], max_parts=2
    )
    table.upsert(initial_df, 0)
    for batch_id in (1, 2):
        table.upsert(table.read().withColumn("value", F.col("value") + 1), batch_id)
    assert_rows(table.read(), [(0, 2)])


def test_keeps_latest_reading_across_compactions_without_state_store(
    spark, tmp_path, monkeypatch
):
    def make_reading(station, value, day):
        return (
            "A",
            station,
            datetime(2000, 1, 1),
            "PRCP",
            "",
            value,
            datetime(2020, 1, day),
        )

    for rows in (
        [
            make_reading("kept", 1.0, 5),
            make_reading("withdrawn", 1.0, 1),
            make_reading("tied", 3.0, 1),
        ],
        [
            make_reading("withdrawn", None, 2),
            make_reading("tied", None, 1),
            make_reading("tied", 2.0, 1),
        ],
        [make_reading("kept", 9.0, 4), make_reading("withdrawn", 9.0, 1)],
    ):
        append_input_file(tmp_path, "station_readings", rows)
    make_early_compacting_table = partial(UpsertTable, max_parts=2)
    monkeypatch.setattr(
        "harvestlens.streaming.weather.UpsertTable", make_early_compacting_table
    )
    output_dir = tmp_path / "out"
    options = StreamOptions(files_per_batch=1)
    all_jobs()["stream_latest_readings"](spark, str(tmp_path), str(output_dir), options)

    latest_df = read_upserts(spark, f"{output_dir}/latest_readings.upserts").select(
        "station", "value"
    )
    assert_rows(latest_df, [("kept", 1.0), ("withdrawn", None), ("tied", 3.0)])
    assert any(".merged" in file for file in latest_df.inputFiles())
    assert not list(output_dir.glob("*.checkpoint/state"))
