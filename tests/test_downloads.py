"""Tests for reshaping and auditing wide-format downloads."""

import csv
import json

import pytest

from harvestlens.operators.reshape import find_year_columns
from harvestlens.plans.downloads.audits import wide_cell_audit
from harvestlens.plans.downloads.reshape import reshape_crops, reshape_gdp
from harvestlens.plans.panels.production import crop_features
from harvestlens.settings import GDP_YEARS, PRODUCTION_YEARS
from harvestlens.sources.outputs import Outputs
from tests.helpers import assert_rows, collect_rows, write_tables


def write_wide_csv(path, header, rows):
    padded_rows = [row + [""] * (len(header) - len(row)) for row in rows]
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *padded_rows])


def test_finds_year_columns_with_optional_prefix():
    columns = ["country", "Y1962", "1961", "yr1963", "Y1962F", "1999"]
    assert find_year_columns(columns, range(1961, 1964)) == ["1961", "Y1962", "yr1963"]


def test_rejects_duplicate_year_columns():
    with pytest.raises(ValueError, match="several columns"):
        find_year_columns(["1961", "y1961"], range(1961, 1962))


def test_missing_year_column_fails_job(spark, tmp_path):
    header = ["src_order", "country", *(year for year in GDP_YEARS if year != 1990)]
    write_wide_csv(tmp_path / "gdp_raw.csv", header, [[1, "Aland"]])
    with pytest.raises(ValueError, match="1990"):
        reshape_gdp(spark, str(tmp_path))


def test_raw_csv_to_features_end_to_end(spark, tmp_path):
    write_wide_csv(
        tmp_path / "crops_raw.csv",
        [
            "Country",
            "Item",
            "Unit",
            "Element",
            *(f"Y{year}" for year in PRODUCTION_YEARS),
        ],
        [
            ["Aland", "Wheat", "ha", "Area", 5, 5, 5, 5, 5],
            ["Aland", "Wheat", "t", "Production", 10, " 1e1 ", 8, "..", 12],
            ["Aland", "Wheat", "kg", "Production", 99, 99, 99, 99, 99],
            ["Bora, Rep.", "Wheat", "t", "Production", 7, 7, 7, 7, 7],
        ],
    )
    output_dir = str(tmp_path / "out")
    long_df = reshape_crops(spark, str(tmp_path), output_dir)
    assert long_df.columns == ["country", "year", "item", "production"]
    assert_rows(
        Outputs(spark, output_dir).csv("crops", long_df.schema).read(),
        collect_rows(long_df),
    )

    features_df = crop_features(spark, output_dir).filter("year <= 1965")
    sqrt_two = 2**0.5
    assert_rows(
        features_df.select("country", "year", "production", "change", "zscore"),
        [
            ("Aland", 1961, 10.0, 0, 0.0),
            ("Aland", 1962, 10.0, 1, 0.0),
            ("Aland", 1963, 8.0, 0, -sqrt_two),
            ("Aland", 1964, None, 0, None),
            ("Aland", 1965, 12.0, 0, sqrt_two),
            *(
                ("Bora, Rep.", year, 7.0, int(year > 1961), None)
                for year in range(1961, 1966)
            ),
        ],
    )


def test_csv_src_order_is_compared_numerically(spark, tmp_path):
    write_wide_csv(
        tmp_path / "crops_raw.csv",
        ["src_order", "country", "item", "unit", "element", *PRODUCTION_YEARS],
        [
            [10, "Aland", "Wheat", "t", "Production", 1],
            [9, "Aland", "Wheat", "t", "Production", 2],
        ],
    )
    assert_rows(
        reshape_crops(spark, str(tmp_path)).dropna(), [("Aland", 1961, "Wheat", 2.0)]
    )


def test_invalid_cells_are_quarantined(spark, tmp_path):
    row = {
        "src_order": 4,
        "y1968": " 1,200.0",
        "y1969": " .. ",
        "y1970": "-1",
        "y1971": "1e999",
    }
    wide_cell_audit(spark, write_tables(tmp_path / "in", gdp_raw=[row]), str(tmp_path))
    assert_rows(
        Outputs(spark, str(tmp_path)).table("invalid_cells").read(),
        [("gdp", 4, 1968, " 1,200.0"), ("gdp", 4, 1971, "1e999")],
    )
