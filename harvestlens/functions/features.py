"""Change flags, rainfall bands, income class names and classifier feature vectors."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from harvestlens.settings import INCOME_NAMES

RAINFALL_BANDS = ("dry", "normal", "wet", "unknown")

# Smallest z-score that exceeds 1 when rounded to nine decimals. A country with two years of data
# has z-scores of exactly -1 and 1, and floating-point error must not change their band.
_ANOMALY_ZSCORE_THRESHOLD = 1.0000000005

# Maps each feature name to a SQL expression over the `change` and `band` columns.
FeatureSet = Mapping[str, str]

CHANGE_FLAG_FEATURES: FeatureSet = {"change": "change"}
CHANGE_FEATURES: FeatureSet = {"fall": "change = 0", "rise": "change = 1"}
RAIN_FEATURES: FeatureSet = {band: f"band = '{band}'" for band in RAINFALL_BANDS}
CHANGE_AND_RAIN_FEATURES: FeatureSet = {**CHANGE_FEATURES, **RAIN_FEATURES}
CHANGE_BY_RAIN_FEATURES: FeatureSet = {
    f"{change} when {band}": f"{CHANGE_FEATURES[change]} AND {RAIN_FEATURES[band]}"
    for change in CHANGE_FEATURES
    for band in RAIN_FEATURES
}


def change_flag(value: Column, previous: Column) -> Column:
    """Return 1 if ``value >= previous``, otherwise 0 (including when either is null)."""
    return F.when(value >= previous, 1).otherwise(0)


def rainfall_band(zscore: Column) -> Column:
    """Classify a z-score as 'dry' (below -1), 'wet' (above 1), 'unknown' (null) or 'normal'."""
    return (
        F.when(zscore.isNull(), "unknown")
        .when(zscore <= -_ANOMALY_ZSCORE_THRESHOLD, "dry")
        .when(zscore >= _ANOMALY_ZSCORE_THRESHOLD, "wet")
        .otherwise("normal")
    )


def income_class_name(income_class: Column) -> Column:
    """Map an income class (1 to 5) to its name, or to null if there is no class."""
    return F.get(F.lit(list(INCOME_NAMES)), income_class - 1)


def feature_vector(features: FeatureSet) -> Column:
    """Assemble the features into an array of doubles, in feature set order."""
    return F.array(
        *(F.expr(f"CAST({sql_expr} AS DOUBLE)") for sql_expr in features.values())
    )
