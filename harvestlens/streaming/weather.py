"""Streaming jobs for weather pages, station readings and yearly country weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlens.catalog import job
from harvestlens.functions.features import rainfall_band
from harvestlens.functions.scores import array_sum
from harvestlens.operators.assemble import COUNTRY_YEAR
from harvestlens.operators.observations import (
    STATION_DATE,
    country_means,
    is_usable,
    station_means,
)
from harvestlens.operators.skew import group_key, lookup_join
from harvestlens.sources import schemas
from harvestlens.sources.folders import materialize
from harvestlens.sources.pages import extract_page_records, parse_pages
from harvestlens.sources.upserts import UpsertTable
from harvestlens.streaming.histories import build_histories, with_ingestion_metadata
from harvestlens.streaming.runner import (
    CATCH_UP,
    StreamOptions,
    StreamRun,
    current_batch_timestamp,
)


@job
def stream_weather_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Incrementally compute the yearly country weather of ``weather_ingest`` as pages arrive.

    The state holds the running mean per station and date. Each batch recomputes the averages of
    countries whose stations changed. Maintains the ``weather`` table.
    """
    run = StreamRun(spark, output_dir, "weather", options)
    locations = run.fixed(data_dir, "location_codes")
    # Repartition first, since even one small file can take minutes to parse.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pages = run.arriving(data_dir, "weather_pages").repartition(
        num_partitions, "page_id"
    )
    means = station_means(extract_page_records(parse_pages(pages)).filter(is_usable()))
    stations_table = UpsertTable(
        run.outputs, "station_means", means.schema, STATION_DATE, ["code"]
    )
    weather_table = UpsertTable(
        run.outputs, "weather", schemas.WEATHER, COUNTRY_YEAR, ["country"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_codes = (
            stations_table.upsert(batch_df, batch_id).select("code").distinct()
        )
        affected_countries = locations.join(changed_codes, "code").select("country")
        affected_locations = materialize(
            locations.join(affected_countries, "country", "left_semi")
        )
        candidate_stations = stations_table.read_around(affected_locations)
        weather_table.upsert(
            country_means(candidate_stations, affected_locations), batch_id
        )

    run.each_batch(means, process_batch)
    return weather_table.read()


@job
def stream_latest_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Keep the latest value of each station reading, handling duplicates and corrections.

    The latest ``reported_at`` wins regardless of arrival order, and a later null retracts the
    value. Ties go to the highest value. Maintains the ``latest_readings`` table, which applies
    this ordering itself, so the stream is stateless and a batch's cost depends only on its size.
    """
    run = StreamRun(spark, output_dir, "latest_readings", options)
    keys = [*STATION_DATE, "datatype"]
    readings = run.arriving(data_dir, "station_readings").select(
        *keys, "value", "reported_at"
    )
    bucket_cols = ["code", "station"]
    order_cols = ["reported_at", "value"]
    latest_table = UpsertTable(
        run.outputs,
        "latest_readings",
        readings.schema,
        keys,
        bucket_cols,
        latest_by=order_cols,
    )
    run.each_batch(readings, latest_table.upsert)
    return latest_table.read()


@job
def stream_feed_daily_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Count the feed's distinct readings, missing values and duplicates per day and location.

    A row counts towards its ``reported_at`` date, however late it arrives, so every distinct
    reading must be retained in the ``feed_readings`` table, bucketed by day. Each batch is
    deduplicated against the stored readings for its days and locations, and its counts are added
    to the stored totals. Maintains the ``feed_daily_counts`` table.
    """
    run = StreamRun(spark, output_dir, "feed_daily_counts", options)
    keys = ["day", "code"]
    feed = run.arriving(data_dir, "station_readings")
    readings = feed.select(F.to_date("reported_at").alias("day"), "*")
    readings_table = UpsertTable(
        run.outputs, "feed_readings", readings.schema, readings.columns, ["day"]
    )
    counts_table = UpsertTable(
        run.outputs, "feed_daily_counts", schemas.FEED_MONITOR, keys
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Count every row as a duplicate, then subtract one for each new distinct reading.
        batch_counts = materialize(
            batch_df.groupBy(*keys).agg(F.count("*").alias("repeats"))
        )
        join_key = group_key(keys).alias("_group")

        def read_affected_rows(table: UpsertTable) -> DataFrame:
            candidates = table.read_around(batch_counts).select("*", join_key)
            batch_keys = batch_counts.select(join_key)
            return lookup_join(candidates, batch_keys, ["_group"], "left_semi").drop(
                "_group"
            )

        new_reading_counts = readings_table.insert_new(
            batch_df, read_affected_rows(readings_table), batch_id
        ).select(
            *keys,
            F.lit(1).alias("readings"),
            F.col("value").isNull().cast("int").alias("missing_values"),
            F.lit(-1).alias("repeats"),
        )
        partial_counts = (
            read_affected_rows(counts_table)
            .unionByName(new_reading_counts)
            .unionByName(batch_counts, allowMissingColumns=True)
        )
        totals = (
            F.sum(name).alias(name)
            for name in ("readings", "missing_values", "repeats")
        )
        counts_table.upsert(partial_counts.groupBy(*keys).agg(*totals), batch_id)

    run.each_batch(readings, process_batch)
    return counts_table.read()


@job
def stream_rainfall_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Update each country's latest rainfall z-score and band as yearly weather arrives.

    The state holds each country's yearly values, so late data for an earlier year also revises the
    z-score. The latest value for a year wins. Maintains the ``rainfall_status`` table.
    """
    run = StreamRun(spark, output_dir, "rainfall_status", options)
    stream = with_ingestion_metadata(run.arriving(data_dir, "weather")).filter(
        F.col("prcp").isNotNull()
    )
    rainfall = F.col("history.prcp")
    num_years = F.array_size("history")
    means = F.array_repeat(array_sum(rainfall) / num_years, num_years)
    deviations = F.zip_with(rainfall, means, lambda x, mean: x - mean)
    stddev = F.sqrt(array_sum(F.transform("deviations", lambda x: x * x)) / num_years)
    zscore = F.try_divide(F.element_at("deviations", -1), stddev)
    status = (
        build_histories(stream, ["country"], "prcp")
        .withColumn("deviations", deviations)
        .select(
            "country",
            num_years.cast("bigint").alias("years"),
            F.array_max("history.year").alias("latest_year"),
            F.when(F.array_min(rainfall) < F.array_max(rainfall), zscore).alias(
                "zscore"
            ),
        )
    )
    return run.maintain(
        status.withColumn("band", rainfall_band(F.col("zscore"))), ["country"]
    )
