"""Study scope constants and configurable analysis parameters."""

from dataclasses import dataclass

# The two production tables.
PRODUCTION_SOURCES = ("crops", "livestock")

# Year columns in the wide-format source files.
PRODUCTION_YEARS = range(1961, 2015)
GDP_YEARS = range(1968, 2017)

# The measure selected from the production source files.
PRODUCTION_ELEMENT = "Production"

# Mapping of weather column names to datatypes, and the inclusive date range of the study.
WEATHER_MEASURES = {"tavg": "TAVG", "prcp": "PRCP"}
WEATHER_PERIOD = ("1961-01-01T00:00:00", "2017-01-01T00:00:00")

# Countries whose border changes cause breaks in production data unrelated to agriculture.
TERRITORIAL_CHANGE_COUNTRIES = (
    "China",
    "Russia",
    "Yemen",
    "Serbia",
    "Vietnam",
    "United Kingdom",
    "France",
)

# Per-capita GDP quintiles, from lowest to highest.
INCOME_CLASSES = (1, 2, 3, 4, 5)
INCOME_NAMES = (
    "Low Income",
    "Lower Middle Income",
    "Middle Income",
    "Upper Middle Income",
    "High Income",
)


@dataclass(frozen=True)
class StudySettings:
    """Parameters for building the training table and fitting models on it.

    Attributes:
        excluded_from_crops: Countries whose crop rows are dropped.
        excluded_from_livestock: Countries whose livestock rows are dropped.
        excluded_from_gdp: Countries excluded when computing the income classes.
        drop_missing_gdp: Drop rows with missing GDP instead of ranking them lowest.
        min_countries: Minimum number of producing countries required to model a commodity.
        min_transactions: Minimum number of training rows required to model a commodity.
        train_share: Probability that a random split assigns a row to the training set.
        seed: Seed for all random operations.
        smoothing: Additive smoothing for the Naive Bayes models.
        last_training_year: Backtests train up to this year and are evaluated on later years.
    """

    excluded_from_crops: tuple[str, ...] = TERRITORIAL_CHANGE_COUNTRIES
    excluded_from_livestock: tuple[str, ...] = ()
    excluded_from_gdp: tuple[str, ...] = ()
    drop_missing_gdp: bool = False
    min_countries: int = 50
    min_transactions: int = 1000
    train_share: float = 0.7
    seed: int = 42
    smoothing: float = 1.0
    last_training_year: int = 2000

    def __post_init__(self) -> None:
        if not 0 <= self.train_share <= 1:
            raise ValueError(
                f"train_share must lie from 0 to 1, not {self.train_share}"
            )
        if self.smoothing <= 0:
            raise ValueError(f"smoothing must be positive, not {self.smoothing}")


DEFAULT_SETTINGS = StudySettings()
