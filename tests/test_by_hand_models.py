"""Tests for the model jobs on a synthetic dataset with hand-computed expected results.

Fifty countries, ten per income class, have weather and GDP data from 1991. Wool exactly meets the
eligibility thresholds of 50 countries and 1,000 rows. Its production rises in class 5 and falls in
all others, so a model predicts 5 for a rise and 1 for a fall (the lowest class in a four-way tie).
"""

from concurrent.futures import ThreadPoolExecutor
from math import log

import pytest

from harvestlens.catalog import all_jobs
from harvestlens.plans.panels.sensitivity import sensitivity_gap_ranking
from harvestlens.plans.panels.transactions import stage_sql_views
from harvestlens.settings import StudySettings
from tests.helpers import assert_rows, write_tables

CLASS_BY_COUNTRY = {"France": 1} | {f"c{n}": n // 10 + 1 for n in range(1, 50)}
CLASSES = range(1, 6)
LATER = [(name, year) for name in CLASS_BY_COUNTRY for year in range(2001, 2011)]


def expected_prediction(label: int) -> int:
    return 5 if label == 5 else 1


# Job name -> (SQL filter on the job's output, expected rows after filtering).
EXPECTED = {
    "item_universe": (
        "true",
        [("Wool",), ("Short",), ("Narrow",), ("Wheat",), (None,)],
    ),
    "item_support": ("true", [("Wool", 1000, 50)]),
    "insufficient_items": (
        "true",
        [("Short", 999, 50), ("Narrow", 1029, 49), ("Wheat", 980, 49), (None, 0, 0)],
    ),
    "exclusion_effect": (
        "true",
        [
            (scenario, item, 1000, 50, 1, 0.2)
            for scenario, item in (
                ("none", "Wheat"),
                ("none", "Wool"),
                ("crops", "Wool"),
            )
        ],
    ),
    "support_threshold_sweep": (
        "min_transactions = 1000 AND min_countries >= 25",
        [
            (25, 1000, 2, 2029, 10 / 49, (10 / 49 + 0.2) / 2),
            (50, 1000, 1, 1000, 0.2, 0.2),
            (100, 1000, 0, 0, None, None),
        ],
    ),
    "result_extents": ("true", [(1, 1000, 1000, 50, 50, 1.0, 1.0)]),
    "labeled_features": (
        "item = 'Wool' AND country = 'c49' AND year = 1991",
        [("c49", 1991, "Wool", 1, 5, [1.0], [0.0, 1.0, 0.0, 0.0, 0.0, 1.0])],
    ),
    "weather_sensitivity_by_income": (
        "item = 'Wool'",
        [("Wool", c, "unknown", 200, 200 * (c < 5), float(c < 5)) for c in CLASSES],
    ),
    "feature_information": (
        "true",
        [("Wool", -0.2 * log(0.2) - 0.8 * log(0.8), 1000.0, 4)],
    ),
    "naive_bayes_fit": (
        "class = 5 AND feature IN ('rise', 'fall')",
        [
            ("Wool", 5, "rise", 100, 100, log(101 / 505), log(101 / 206)),
            ("Wool", 5, "fall", 100, 0, log(101 / 505), log(1 / 206)),
        ],
    ),
    "naive_bayes_predict": (
        "country IN ('c39', 'c40') AND year <= 2001",
        [
            ("c39", 2001, "Wool", 0, 4, 1, 101 / 405),
            ("c40", 2001, "Wool", 1, 5, 5, 101 / 105),
        ],
    ),
    "backtest_accuracy": ("true", [("Wool", 500, 500, 0.4, 0.2)]),
    "gaussian_bayes_backtest": ("true", [("Wool", 500, 0.4)]),
    "confusion_matrix": (
        "true",
        [
            ("Wool", c, expected_prediction(c), 100, 1.0, 1.0 if c == 5 else 0.25)
            for c in CLASSES
        ],
    ),
    "feature_set_comparison": (
        "true",
        [
            ("Wool", "rain", 0.2),
            *(("Wool", name, 0.4) for name in ("change", "both", "crossed")),
        ],
    ),
    "rolling_backtest": (
        "true",
        [("Wool", 1991 + n, 50 * n, 50, 0.4) for n in range(1, 20)],
    ),
    # With one of its countries held out, class 1 is smaller than class 2 and is no longer predicted.
    "leave_country_out_accuracy": ("true", [("Wool", 1000, 200, 0.2)]),
    "country_income_vote": (
        "true",
        [
            (
                name,
                year,
                expected_prediction(CLASS_BY_COUNTRY[name]),
                1,
                1,
                CLASS_BY_COUNTRY[name],
            )
            for name, year in LATER
        ],
    ),
}


def series(item: str | None, last_year: int = 2010) -> list[tuple]:
    years = range(1990, last_year + 1)
    signs = {
        name: 1.0 if label == 5 else -1.0 for name, label in CLASS_BY_COUNTRY.items()
    }
    return [
        (name, year, item, sign * year)
        for name, sign in signs.items()
        for year in years
    ]


def write_study(data_dir, rainfall_fn=lambda year: 500.0, **production_tables) -> str:
    keys = [(name, year) for name in CLASS_BY_COUNTRY for year in range(1991, 2012)]
    weather = [(name, year, None, rainfall_fn(year)) for name, year in keys]
    gdp = [(name, year, float(CLASS_BY_COUNTRY[name])) for name, year in keys]
    return write_tables(data_dir, weather=weather, gdp=gdp, **production_tables)


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    narrow_rows = [row for row in series("Narrow", 2011) if row[0] != "France"]
    livestock = series("Wool") + series("Short")[:-1] + narrow_rows + series(None)
    data_dir = write_study(
        tmp_path_factory.mktemp("in"), crops=series("Wheat"), livestock=livestock
    )

    def run_job(name):
        return jobs[name](spark, data_dir).filter(EXPECTED[name][0]).toArrow()

    jobs = all_jobs()
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_results(runs, name):
    assert_rows(runs[name].result(), EXPECTED[name][1])


def test_item_with_drought_losses_only_in_low_income_classes_ranks_first(
    spark, tmp_path
):
    def make_rows(item, affected_classes):
        keys = [row[:2] for row in series(item)]
        return [
            (
                c,
                year,
                item,
                float(year != 1995 or CLASS_BY_COUNTRY[c] not in affected_classes),
            )
            for c, year in keys
        ]

    livestock = (
        make_rows("Poor", (1, 2)) + make_rows("All", CLASSES) + make_rows("Top", (5,))
    )
    data_dir = write_study(
        tmp_path, lambda year: 500.0 * (year != 1995), livestock=livestock
    )
    expected = [
        ("Poor", 1.0, 0.0, 1.0, 1),
        ("All", 1.0, 1.0, 0.0, 2),
        ("Top", 0.0, 0.5, -0.5, 3),
    ]
    assert_rows(sensitivity_gap_ranking(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("setting", "label"),
    [({}, 3), ({"drop_missing_gdp": True}, 2), ({"excluded_from_gdp": ("a", "b")}, 1)],
)
def test_income_class_is_consistent_across_sql_views(spark, tmp_path, setting, label):
    gdp = [("a", 2000, None), ("b", 2000, 1.0), ("c", 2000, 2.0)]
    data_dir = write_tables(
        tmp_path, gdp=gdp, crops=[("c", 2000, "Mace")], weather=[("c", 2000)]
    )
    query = "SELECT gdp.class a, full_data.class b FROM gdp JOIN full_data USING (country, year)"
    result_df = stage_sql_views(spark, data_dir, StudySettings(**setting), query)
    assert_rows(result_df, [(label, label)])
