"""Boundary-case tests for each job's rules, with hand-computed expected results."""

import json
from datetime import datetime

import pytest

from harvestlens.catalog import all_jobs
from tests.helpers import assert_rows, write_tables

LOCATIONS = [("Aland", "A1"), ("Aland", "A2"), ("Bora", "B"), ("Cora", "C")]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: all_jobs()[name](
        spark, write_tables(tmp_path / name, **tables)
    )


def make_reading(code, station, year, datatype, value, second=0):
    return code, station, datetime(year, 1, 1, 0, 0, second), datatype, "", value


def make_rainfall_rows(country, rainfall_by_year):
    return [(country, year, None, amount) for year, amount in rainfall_by_year.items()]


def test_resolves_alias_chains_and_flags_cycles(run):
    aliases = ["ab", "az", "bc", "cd", "dd", "xy", "yx", "wx", "ss", "ab"]
    resolved = [
        ("a", "d", 3),
        ("b", "d", 2),
        ("c", "d", 1),
        ("d", "d", 0),
        ("s", "s", 0),
    ]
    expected = [(*row, False) for row in resolved] + [
        (name, None, None, True) for name in "wxy"
    ]
    assert_rows(run("resolve_alias_chains", country_aliases=aliases), expected)


def test_country_names_are_normalized_audited_and_fuzzy_matched(run):
    tables = {
        "name_rules": [(1, r"\s*\*$", "")],
        "country_aliases": [("Old Aland", "Aland")],
        "crops_raw": [
            (2, "Aland", "Mace", "t", "Production", "1"),
            (1, "Old Aland *", "Mace", "t", "Production", "2"),
        ],
        "gdp_raw": [
            (1, "ALAND"),
            (2, "Dora"),
            (3, "Alandia"),
            (4, "Alandias"),
            (5, None),
        ],
        "location_codes": LOCATIONS,
    }
    assert_rows(
        run("harmonize_panels", **tables).dropna(),
        [("crops", "Aland", 1961, "Mace", 2.0)],
    )
    assert_rows(
        run("country_name_audit", **tables).filter("country = 'Aland'").drop("country"),
        [
            ("crops", "Aland", 1, 2),
            ("crops", "Old Aland *", 1, 2),
            ("weather", "Aland", 2, 2),
        ],
    )
    matches = [("ALAND", "Aland", 0), ("Dora", "Bora", 1), ("Alandia", "Aland", 2)]
    assert_rows(
        run("country_alias_suggestions", **tables), [*matches, ("Alandias", None, None)]
    )


def test_audit_reports_duplicate_series_and_discarded_values(run):
    raw_rows = [
        (1, "Aland", "Wool", "t", "Production", "1", "..", "3"),
        (2, "Aland", "Wool", "kg", "Production", "1e0", "2", "4"),
        (3, "Aland", "Wool", "t", "production", "9"),
    ]
    expected = [("livestock", 2, "Aland", "Wool", 1, False, 1, 1)]
    assert_rows(run("ignored_series_audit", livestock_raw=raw_rows), expected)
    long_df = run("reshape_livestock", livestock_raw=raw_rows)
    assert_rows(
        long_df.dropna(), [("Aland", 1961, "Wool", 1.0), ("Aland", 1963, "Wool", 3.0)]
    )


def test_station_scoring_requires_ten_values(run):
    def make_readings(station, values):
        return [
            make_reading("B", station, 1990 + n, "PRCP", float(x))
            for n, x in enumerate(values)
        ]

    # The median is 20 and the MAD is 1, so 10 scores exactly at the threshold and 31 exceeds it.
    values = [19, 19, 19, 20, 20, 21, 21, 21, 10, 31]
    readings = make_readings("a", values) + make_readings("b", values[1:])
    outliers_df = run("station_outliers", station_readings=readings)
    assert_rows(
        outliers_df.select("station", "value", "median", "score"),
        [("a", 31.0, 20.0, 11.0)],
    )

    readings = (
        make_readings("a", [1, 3] * 5)
        + make_readings("b", [10, 90] * 5)
        + make_readings("level", [7] * 10)
    )
    readings += make_readings("short", range(9))
    anomalies_df = run(
        "station_based_anomaly", station_readings=readings, location_codes=LOCATIONS
    )
    assert_rows(
        anomalies_df, [("Bora", 1990 + n, 2, -((-1.0) ** n)) for n in range(10)]
    )


def test_baseline_requires_ten_of_previous_thirty_years(run):
    rain = {1970 + n: 100.0 + 200 * (n % 2) for n in range(10)} | {2000: 450.0}
    weather = make_rainfall_rows("Aland", rain) + make_rainfall_rows(
        "Bora", rain | {2000: None, 2001: 450.0}
    )
    assert_rows(
        run("past_only_anomaly", weather=weather).filter("year >= 1979"),
        [
            ("Aland", 1979, 9, None),
            ("Aland", 2000, 10, 2.5),
            ("Bora", 1979, 9, None),
            ("Bora", 2000, 10, None),
            ("Bora", 2001, 9, None),
        ],
    )


def test_rainfall_spells_end_at_gaps_and_must_exceed_one_stddev(run):
    # Eight years are 200 from the mean of 500 and 24 equal it, so the standard deviation is 100.
    rain = dict.fromkeys(range(1961, 1985), 500.0) | dict.fromkeys(
        (1990, 1991, 1992, 1994), 300.0
    )
    rain |= {1995: 700.0, 1996: None, 1997: 700.0, 1998: 700.0, 2000: 700.0}
    weather = make_rainfall_rows("Aland", rain) + make_rainfall_rows(
        "Bora", {1: 1.0, 2: 1.0, 3: 3.0, 4: 3.0}
    )
    weather += make_rainfall_rows("Cora", {2000: None})
    expected = [("Aland", "dry", 1990, 1992, -2.0), ("Aland", "wet", 1997, 1998, 2.0)]
    assert_rows(run("rainfall_spells", weather=weather), expected)
    assert_rows(
        run("precipitation_anomaly", weather=weather)
        .filter("year = 2000")
        .drop("year"),
        [("Aland", 700.0, 500.0, 100.0, 2.0), ("Cora", None, None, None, None)],
    )
    assert_rows(
        run("weather_countries", weather=weather), zip(["Aland", "Bora", "Cora"])
    )


def test_territorial_break_requires_three_series_and_majority_in_same_direction(run):
    next_year_values = {
        "Halved": [5.0, 5.0, 10.0, 0.0],
        "Doubled": [20.0, 20.0, 19.9],
        "Half of them": [5.0, 5.0, 10.0, 10.0],
        "Both ways": [5.0, 20.0, 10.0],
        "Too few": [1.0, 1.0, None],
    }
    rows = [
        (country, year, f"Item {index}", amount)
        for country, values in next_year_values.items()
        for index, value in enumerate(values)
        for year, amount in ((1990, 10.0), (1991, value), (1993, 999.0))
    ]
    breaks_df = run("territorial_breaks", crops=rows[3:], livestock=rows[:3])
    assert_rows(breaks_df, [("Halved", 1991, 3, 2, 0), ("Doubled", 1991, 3, 0, 2)])


def test_trends_and_correlations_for_linear_series(run):
    def make_series(item, num_years, slope):
        return [("Aland", 1970 + n, item, 500.0 + slope * n) for n in range(num_years)]

    weather = [
        ("Aland", 1970 + n, 9.0 if n < 10 else None, 100.0 + n) for n in range(30)
    ]
    livestock = (
        make_series("Wool", 30, -2)
        + make_series("Eggs", 29, 1)
        + make_series("Wax", 10, 0)
        + make_series("Fat", 9, 1)
    )
    assert_rows(
        run("weather_trends", weather=weather),
        [("Aland", "tavg", 10, 0.0, None), ("Aland", "prcp", 30, 1.0, 1.0)],
    )
    assert_rows(
        run("production_trends", livestock=livestock).drop("source", "country"),
        [("Wool", 30, -2.0, 1.0), ("Eggs", 29, 1.0, 1.0), ("Wax", 10, 0.0, None)],
    )
    correlations_df = run(
        "production_rain_correlation", livestock=livestock, weather=weather
    )
    assert_rows(correlations_df, [("livestock", "Wool", 30, 1, -1.0)])
    features_df = run(
        "livestock_features",
        livestock=make_series("Wax", 2, 0) + make_series(None, 1, 0),
    )
    assert_rows(
        features_df.select("item", "change", "mean", "stddev", "zscore"),
        [
            ("Wax", 0, 500.0, 0.0, None),
            ("Wax", 1, 500.0, 0.0, None),
            (None, 0, None, None, None),
        ],
    )


def test_income_transitions_do_not_span_missing_years(run):
    amounts = {"a": (1.0, 2.0, 1.0), "b": (2.0, 1.0, None), "c": (3.0, None, 3.0)}
    gdp = [
        (name, 2000 + n, x) for name, row in amounts.items() for n, x in enumerate(row)
    ]
    expected = [(2001, 1, 2, 1, 1.0), (2001, 2, 1, 1, 1.0), (2002, 2, 1, 1, 1.0)]
    assert_rows(run("income_transitions", gdp=gdp * 2), expected)


def test_shock_recovery_handles_overlaps_gaps_and_unrecovered_shocks(run):
    rain = dict.fromkeys(range(1980, 2000), 500.0) | {
        1991: 0.0,
        1992: 999.0,
        1997: 0.0,
        1999: 0.0,
    }
    production = {1990: 10.0, 1991: 5.0, 1992: 4.0, 1993: 5.0, 1995: 10.0}
    production |= {1997: 9.0, 1998: 8.0, 1999: 4.0}
    shocks_df = run(
        "weather_shock_recovery",
        crops=[("Aland", year, "Mace", amount) for year, amount in production.items()],
        weather=make_rainfall_rows("Aland", rain),
        gdp=[("Aland", year, 1.0) for year in rain],
    )
    assert_rows(shocks_df, [("Mace", 1, 3, (0.5 + 0.2 + 0.5) / 3, 2, (4 + 1) / 2)])
