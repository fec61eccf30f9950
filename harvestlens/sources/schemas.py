"""Declared schemas of the tables that the jobs read."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from harvestlens.settings import GDP_YEARS, PRODUCTION_YEARS

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE, TIME = DoubleType(), TimestampNTZType()


def _schema(columns: dict[str, DataType], years: range = range(0)) -> StructType:
    year_cols = {f"y{year}": TEXT for year in years}
    return StructType(
        [StructField(name, dtype) for name, dtype in (columns | year_cols).items()]
    )


_PRODUCTION = _schema(
    {"country": TEXT, "year": INT, "item": TEXT, "production": DOUBLE}
)
_WIDE_PRODUCTION = _schema(
    {"src_order": LONG, "country": TEXT, "item": TEXT, "unit": TEXT, "element": TEXT},
    PRODUCTION_YEARS,
)
_HARVEST_FIELDS = {"country": TEXT, "year": INT, "item": TEXT, "change": INT}

WEATHER = _schema({"country": TEXT, "year": INT, "tavg": DOUBLE, "prcp": DOUBLE})

# Schemas of the supported input tables, keyed by table name.
TABLES = {
    "crops": _PRODUCTION,
    "livestock": _PRODUCTION,
    "gdp": _schema({"country": TEXT, "year": INT, "amount": DOUBLE}),
    "weather": WEATHER,
    "crops_raw": _WIDE_PRODUCTION,
    "livestock_raw": _WIDE_PRODUCTION,
    "gdp_raw": _schema({"src_order": LONG, "country": TEXT}, GDP_YEARS),
    "weather_pages": _schema(
        {
            "page_id": LONG,
            "request_id": LONG,
            "code": TEXT,
            "fetched_at": TIME,
            "body": TEXT,
        }
    ),
    "station_readings": _schema(
        {
            "code": TEXT,
            "station": TEXT,
            "date": TIME,
            "datatype": TEXT,
            "attributes": TEXT,
            "value": DOUBLE,
            "reported_at": TIME,
        }
    ),
    "location_codes": _schema({"country": TEXT, "code": TEXT}),
    "country_aliases": _schema({"alias": TEXT, "country": TEXT}),
    "name_rules": _schema({"rule_order": LONG, "regex": TEXT, "replacement": TEXT}),
    "training_transactions": _schema(
        _HARVEST_FIELDS | {"zscore": DOUBLE, "class": INT}
    ),
}

# Schemas of outputs that are read back from CSV or while still empty.
RESULTS = _schema(
    {"item": TEXT, "accuracy": DOUBLE, "transactions": LONG, "countries": LONG}
)
MODELS = _schema(
    {
        "item": TEXT,
        "class": INT,
        "feature": TEXT,
        "class_rows": LONG,
        "feature_rows": LONG,
        "log_prior": DOUBLE,
        "log_theta": DOUBLE,
    }
)
PREDICTIONS = _schema(
    _HARVEST_FIELDS | {"class": INT, "prediction": INT, "probability": DOUBLE}
)
SCORING_MONITOR = _schema(
    {"item": TEXT, "year": INT, "scored": LONG, "correct": LONG, "accuracy": DOUBLE}
)
FEED_MONITOR = _schema(
    {
        "day": DateType(),
        "code": TEXT,
        "readings": LONG,
        "missing_values": LONG,
        "repeats": LONG,
    }
)
SUPPORT_MONITOR = _schema(
    {"item": TEXT, "countries": LONG, "country_years": LONG, "ready": BooleanType()}
)
