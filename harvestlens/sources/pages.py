"""Raw weather API responses, with one JSON document per page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_SCHEMA = """struct<
    metadata: struct<resultset: struct<offset: bigint, count: bigint, limit: bigint>>,
    results: array<struct<
        date: string, datatype: string, station: string, attributes: string, value: double>>>"""

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_EMPTY_OBJECT = r"\A[ \t\r\n]*\{[ \t\r\n]*\}[ \t\r\n]*\z"
_TIMESTAMP = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one page per file from ``code=<location>`` partition directories.

    All pages for a location share a request ID. The page ID is a hash of the file path.
    """
    files = spark.read.schema("value string, code string").text(path, wholetext=True)
    return files.select(
        F.xxhash64("_metadata.file_path").alias("page_id"),
        F.xxhash64("code").alias("request_id"),
        "code",
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        F.col("value").alias("body"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse ``body`` into ``page``, which is null unless the body is one complete JSON object.

    ``from_json`` ignores content after the first value and returns partial results for malformed
    input. Parsing the body as the first element of a two-element array forces the parser to
    consume all of it, so any parse error rejects the page.
    """
    wrapped = F.concat(F.lit('{"bodies":['), F.col("body"), F.lit(",{}]}"))
    schema = f"bodies array<{PAGE_SCHEMA}>, damaged string"
    is_valid = F.col("page.damaged").isNull() & (F.array_size("page.bodies") == 2)
    parsed_pages = pages.withColumn(
        "page", F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    )
    return parsed_pages.withColumn("page", F.when(is_valid, F.get("page.bodies", 0)))


def is_empty_page(body: Column) -> Column:
    """Check whether the body is ``{}``, which the API returns for a location with no data."""
    return F.coalesce(body.rlike(_EMPTY_OBJECT), F.lit(False))


def extract_page_records(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one typed row per record. Invalid dates become null."""

    def parse_date(record: Column) -> Column:
        raw_date = record["date"]
        date = F.when(raw_date.rlike(_TIMESTAMP), raw_date.try_cast("timestamp_ntz"))
        return record.withField("date", date)

    # Parse dates before the explode so downstream filters cannot repeat the parsing. The outer
    # explode stops Spark from inferring a non-empty filter that would parse each body again.
    records = F.posexplode_outer(F.transform("page.results", parse_date)).alias(
        "index", "record"
    )
    fields = (
        f"record.{name}"
        for name in ("station", "date", "datatype", "attributes", "value")
    )
    return (
        parsed_pages.select("page_id", "code", records)
        .filter(F.col("index").isNotNull())
        .select("page_id", (F.col("index") + 1).alias("record_no"), "code", *fields)
    )
