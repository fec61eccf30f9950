"""Read and write CSV with headers, preserving commas, quotes, line breaks and whitespace."""

from collections.abc import Mapping

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameWriter,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harvestlens.sources import folders

# RFC 4180 quoting: a quote inside a value is doubled, and a backslash is a literal character.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the output file size, since a multiline CSV file is not splittable and is read by one task.
_ROWS_PER_FILE = 2_000_000

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_QUOTED_VALUE = r'(?<![^,])"(?:[^"]++|"")*+"(?![^,])'

_LINE = r"[^\r\n]*+(?:\r\n|[\r\n])"
# A quote opens a quoted value only at the start of a field. Elsewhere (5" nail) it is a literal.
_ENDS_IN_QUOTES = r'^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'

# from_csv treats U+FFFF as a line separator, so it is escaped during parsing.
_NONCHARACTER_ESCAPES = (("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1"))

# Part file names sort in numeric order only while the partition number fits in five digits.
_MAX_PARTITIONS = 100_000


def create_csv_writer(df: DataFrame, null_token: str = "") -> DataFrameWriter:
    """Create a CSV writer that writes a header in each file and no index column."""
    return df.write.format("csv").options(
        **_CSV_OPTIONS, nullValue=null_token, maxRecordsPerFile=_ROWS_PER_FILE
    )


def write_csv(df: DataFrame, path: str, null_token: str = "") -> None:
    """Write CSV files to a new directory, with nulls as ``null_token``. Fail if it exists."""
    create_csv_writer(df, null_token).option(_MARK_SUCCESS, True).save(
        path, mode="errorifexists"
    )


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Check in parallel whether any line in the CSV files has an unclosed quoted value."""
    quoted_df = spark.read.text(path).filter(F.col("value").contains('"'))
    return not quoted_df.filter(
        F.regexp_replace("value", _QUOTED_VALUE, "").rlike('(^|,)"')
    ).isEmpty()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    infer_types: bool = False,
    null_token: str = "",
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file or directory with headers. A malformed line fails the job.

    Args:
        schema: Column names and types, matched by position. If omitted, the header gives the names.
        infer_types: Without a schema, infer types in an extra pass instead of reading strings.
        null_token: String that represents null. Empty values are always read as null.
        multiline: Allow line breaks in quoted values. Each file is then read by a single task, so
            use ``read_csv_in_splits`` for files of unknown size.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS,
        inferSchema=infer_types,
        nullValue=null_token,
        multiLine=multiline,
        mode="FAILFAST",
    )
    return _empty_as_null(reader.csv(path, schema=schema), null_token)


def read_csv_in_splits(
    spark: SparkSession, path: str, null_token: str = ""
) -> DataFrame:
    """Read CSV with headers as strings, splitting large files even if they have multiline values.

    The result is a file scan. Ordering its rows by file name and position gives the input order.
    """
    if not has_quoted_line_breaks(spark, path):
        return read_csv(spark, path, null_token=null_token, multiline=False)
    df = folders.materialize_with_cleanup(
        spark, lambda: _parse_multiline_records(spark, path, null_token)
    )
    return _empty_as_null(df, null_token)


def _empty_as_null(df: DataFrame, null_token: str) -> DataFrame:
    if not null_token:
        return df
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: F.nullif(F.col(name), F.lit("")) for name in string_cols}
    )


def _parse_multiline_records(
    spark: SparkSession, path: str, null_token: str
) -> DataFrame:
    """Reassemble each record from its lines and parse it. Rows are sorted across partitions."""
    options = {
        **_CSV_OPTIONS,
        "nullValue": null_token,
        "multiLine": True,
        "mode": "FAILFAST",
    }
    # This reads only the first record.
    header = spark.read.options(**options, recursiveFileLookup=True).csv(path).columns

    line_sep = _detect_line_separator(spark, path)
    raw_df = spark.read.schema("_text string").text(path, lineSep=line_sep)
    terminated_lines = F.regexp_extract_all(
        F.concat("_text", F.lit(line_sep)), F.lit(_LINE), 0
    )
    lines_df = raw_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        # Partition columns, plus a placeholder because Parquet cannot store an empty struct.
        F.struct(F.lit(0).alias("_filler"), *raw_df.columns[1:]).alias("folder"),
        F.explode(terminated_lines).alias("text"),
    )

    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line", "text")))
    records_df = (
        _with_record_numbers(
            lines_df.withColumn("line", F.monotonically_increasing_id())
        )
        .filter(F.col("record") > 0)
        .repartitionByRange(
            min(raw_df.rdd.getNumPartitions(), _MAX_PARTITIONS), "file", "record"
        )
        .groupBy("file", "record", "folder")
        .agg(F.array_join(sorted_lines["text"], "").alias("text"))
        .sortWithinPartitions("file", "record")
    )
    columns = {
        name.lower(): F.col(f"c{i}").alias(name) for i, name in enumerate(header, 1)
    }
    columns |= {
        name.lower(): F.col("folder")[name].alias(name) for name in raw_df.columns[1:]
    }
    return _parse_csv_columns(records_df, len(header), options).select(
        *columns.values()
    )


def _parse_csv_columns(
    df: DataFrame, num_cols: int, options: Mapping[str, object]
) -> DataFrame:
    """Parse each record's ``text`` into ``num_cols`` columns named ``c1``, ``c2`` and so on."""
    # Prepend an empty field so the parser cannot treat the first character as a byte order mark.
    text = F.concat(F.lit(","), F.rtrim("text", F.lit("\r\n")))
    fields = {f"c{i}": F.col(f"cells.c{i}") for i in range(1, num_cols + 1)}
    for char, escaped in _NONCHARACTER_ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(escaped))
    for char, escaped in reversed(_NONCHARACTER_ESCAPES):
        fields = {
            name: F.replace(fields[name], F.lit(escaped), F.lit(char))
            for name in fields
        }
    csv_options = {key: str(value) for key, value in options.items()}
    # This defaults to NUL, which the parser would then drop from quoted values.
    csv_options["charToEscapeQuoteEscaping"] = '"'
    parsed = F.from_csv(
        text, ", ".join(f"{name} string" for name in ("c0", *fields)), csv_options
    )
    return df.withColumn("cells", parsed).withColumns(fields)


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect the line separator. It only affects how well files split, not the parsed rows."""
    file = folders.find_first_data_file(spark, path)
    sample = folders.read_first_bytes(spark, file.path, 1 << 16) if file else b""
    return "\r" if sample.count(b"\r") > 2 * sample.count(b"\n") else "\n"


def _with_record_numbers(lines_df: DataFrame) -> DataFrame:
    """Number each file's records from 0, and drop the blank lines between them.

    A split may start outside or inside quotes, so both initial states are evaluated. A second
    pass over one summary row per split then resolves the actual state.
    """

    def running_window(*keys: str, order_by: str) -> WindowSpec:
        return (
            Window.partitionBy(*keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    def resolve_col(prefix: str) -> Column:
        return F.when(F.col("starts_open"), F.col(f"{prefix}_in")).otherwise(
            F.col(f"{prefix}_out")
        )

    split_window = running_window("file", "split", order_by="line")
    file_window = running_window("file", order_by="split")
    is_non_blank = ~F.col("text").isin("\n", "\r", "\r\n")
    quote_states = {
        "open_out": F.col("text").rlike(_ENDS_IN_QUOTES),
        "open_in": F.concat(F.lit('"'), "text").rlike(_ENDS_IN_QUOTES),
    }
    record_counts = {
        f"ended_{state}": F.count_if(is_non_blank & ~F.col(f"open_{state}")).over(
            split_window
        )
        for state in ("out", "in")
    }
    lines_df = _propagate_quote_state(
        lines_df.withColumns(quote_states), split_window
    ).withColumns(record_counts)
    lines_df = folders.materialize(lines_df)

    last_values = (
        F.max_by(name, "line").alias(name) for name in (*quote_states, *record_counts)
    )
    starts_in_quotes = F.lag("open_out", 1, False).over(
        Window.partitionBy("file").orderBy("split")
    )
    splits_df = (
        _propagate_quote_state(
            lines_df.groupBy("file", "split").agg(*last_values), file_window
        )
        .withColumn("starts_open", starts_in_quotes)
        .withColumn(
            "earlier",
            F.sum(resolve_col("ended")).over(file_window) - resolve_col("ended"),
        )
        .select("file", "split", "starts_open", "earlier")
    )
    record_number = (
        F.col("earlier") + resolve_col("ended") - (~resolve_col("open")).cast("int")
    )
    return (
        lines_df.join(folders.materialize(splits_df), ["file", "split"])
        .filter(is_non_blank | resolve_col("open"))
        .withColumn("record", record_number)
    )


def _propagate_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert per-segment ``open_out`` and ``open_in`` flags to cumulative states over ``window``.

    The flags indicate whether the text ends inside quotes when it starts outside or inside them,
    respectively. Each segment preserves the state, toggles it, or resets it to a fixed value.
    """
    open_out = F.col("open_out")
    open_in = F.col("open_in")
    toggles_df = segments_df.withColumn(
        "flips", F.count_if(open_out & ~open_in).over(window)
    )
    reset_state = F.when(open_out == open_in, open_out.cast("int") + F.col("flips"))
    resets_df = toggles_df.withColumn(
        "settled", F.last(reset_state, ignorenulls=True).over(window)
    )
    states = {
        name: (F.coalesce("settled", F.lit(initial_state)) + F.col("flips")) % 2 == 1
        for initial_state, name in enumerate(("open_out", "open_in"))
    }
    return resets_df.withColumns(states).drop("flips", "settled")
