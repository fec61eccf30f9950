"""Small input tables that cover edge cases.

All data is synthetic, including the deliberately malformed pages and cells.
"""

import json
from datetime import datetime, timedelta
from random import Random

from harvestlens.settings import GDP_YEARS, PRODUCTION_YEARS

# Offset line and page numbers to avoid collisions with those in the supplied tables.
_FIRST_ID = 10_000_000

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_COUNTRIES = [
    "",
    "..",
    " Padded ",
    "china",
    "Côte d'Or, Rep.",
    "～land",
    "\U0001f33eland",
]
COUNTRIES = _EDGE_CASE_COUNTRIES + [f"Land {number:02d}" for number in range(83)]

ALL_YEARS_ITEM = 'Beans, "broad" & dry '
LATE_ITEM = "Late\nquinoa\\"
EARLY_ITEM = ""
RARE_ITEMS = ["Mace", "mace", "Mace ", "Saffron"]

CELLS = [
    *("12", "0", "-0", "-3.5", "+3", ".5", "5.", " 7 ", "2.5E+3", "1e-2"),
    *(None, "", " ", "..", " .. "),
    *(
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1,200.0",
        "\t5",
        "5\n",
        "１２",
        "-",
        ".",
        "1 2",
    ),
]


def _make_long_tables(rng: Random) -> dict[str, list]:
    weather, gdp, crops, livestock = [], [], [], []

    def make_series(country: str | None, item: str | None, years: range) -> list[tuple]:
        values = [None, 0.0, 0.1, 5.0, 5.0, 10.0, 10.0, 40.0, -1.0]
        sampled_years = [year for year in years if rng.random() > 0.03]
        return [(country, year, item, rng.choice(values)) for year in sampled_years]

    # Countries 10-13 cover only two years of weather, constant rain, null rain, null temperature.
    # Countries 20-22 cover duplicate GDP rows, a revised value, and an extra row with null GDP.
    for country_idx, country in enumerate(COUNTRIES):
        years = range(2000, 2002) if country_idx == 10 else range(1984, 2016)
        for year in years:
            rain = {11: 0.1, 12: None}.get(
                country_idx, rng.choice([None, *range(300, 900, 50)])
            )
            temperature = None if country_idx == 13 else rng.gauss(country_idx / 3, 1)
            weather.append((country, year, temperature, rain))
        for year in range(1985, 2015):
            is_missing = rng.random() < 0.08
            amounts = [
                None if is_missing else country_idx // 3 * 100.0 + rng.choice([0, 300])
            ]
            amounts += {20: amounts * 25, 21: [9e5], 22: [None]}.get(country_idx, [])
            gdp += [(country, year, amount) for amount in amounts]
        crops += make_series(country, ALL_YEARS_ITEM, range(1990, 2010))
        crops += make_series(country, LATE_ITEM, range(2001, 2015))
        livestock += make_series(country, EARLY_ITEM, range(1983, 2001))
        if country_idx % 5 == 0:
            livestock += make_series(country, ALL_YEARS_ITEM, range(1995, 2005))
        for item_idx, item in enumerate(RARE_ITEMS):
            if country_idx // 15 in (item_idx, item_idx + 1) and country_idx % 2:
                crops += make_series(country, item, range(1996, 2005))

    crops += make_series(None, "Mace", range(1990, 2005)) + make_series(
        "Land 01", None, range(1990, 2005)
    )
    crops += make_series("Nowhere", "Unmatched root", range(1990, 2005))
    crops += [("Land 02", year, "Steady salt", 0.1) for year in range(1985, 2005)]
    livestock += make_series(None, "Mace", range(1990, 2005))
    gdp += [(None, 1990, 5.0), (None, 1990, None)]
    gdp += [("Land 03", 1900, 0.0), ("Land 04", 1900, -0.0), ("Land 05", 1901, None)]
    return {"weather": weather, "gdp": gdp, "crops": crops, "livestock": livestock}


def _make_downloads(rng: Random) -> dict[str, list]:
    spellings = [
        None,
        "",
        "Land 01",
        "Land  01*",
        "Old Land",
        "Older Land",
        "LAND 02",
        "Lnd 03",
    ]
    spellings += [
        "Land 07",
        "Cost%land",
        "Côte d’Or, Republic of",
        "Far from everything",
    ]

    def make_random_wide_rows(
        years: range, count: int, **label_choices: list
    ) -> list[dict]:
        return [
            {"src_order": _FIRST_ID + line_number}
            | {column: rng.choice(values) for column, values in label_choices.items()}
            | {f"y{year}": rng.choice(CELLS) for year in years}
            for line_number in rng.sample(range(count), count)
        ]

    label_choices = {
        "country": spellings,
        "item": [None, ALL_YEARS_ITEM, EARLY_ITEM, "Mace", "Mace "],
        "unit": [None, "t", "kg"],
        "element": ["Production"] * 6 + ["production", "Yield", None],
    }
    alias_chain = [(f"Era {number}", f"Era {number + 1}") for number in range(37)]
    return {
        "crops_raw": make_random_wide_rows(PRODUCTION_YEARS, 60, **label_choices),
        "livestock_raw": make_random_wide_rows(PRODUCTION_YEARS, 60, **label_choices),
        "gdp_raw": make_random_wide_rows(GDP_YEARS, 25, country=spellings),
        "name_rules": [(3, "%", "$1\\"), (1, " +", " "), (2, r"\*$", "")],
        "country_aliases": [
            *(
                ("Old Land", "Land 02"),
                ("Old Land", "Land 01"),
                ("Old Land", "Land 01"),
            ),
            *(
                ("Older Land", "Old Land"),
                ("Land 07", "Land 07"),
                ("Self", "Self"),
                ("Self", "Z"),
            ),
            *(
                ("Ping", "Pong"),
                ("Pong", "Ping"),
                ("Serve", "Ping"),
                ("Warm-up", "Serve"),
            ),
            *alias_chain,
        ],
    }


def _make_observation(rng: Random) -> dict:
    year = rng.choice([1960, 1961, *range(1995, 2007), 2017])
    return {
        "station": rng.choice(["s1", "s1", "s2", ""]),
        "date": datetime(year, rng.choice([1, 1, 1, 7]), 1),
        "datatype": rng.choice(
            ["PRCP", "PRCP", "PRCP", "TAVG", "TAVG", "prcp", "SNOW"]
        ),
        "attributes": rng.choice([None, "", ",E"]),
        "value": rng.choice([None, 0.0, -0.0, 9000.0, *map(float, range(100, 130))]),
    }


def _make_pages(rng: Random) -> list[tuple]:
    def serialize_page(
        records: list | None, offset: int | None = 1, count: int | None = 30
    ) -> str:
        resultset = {"offset": offset, "count": count, "limit": 15}
        return json.dumps({"metadata": {"resultset": resultset}, "results": records})

    def make_records(count: int) -> list[dict]:
        observations = [_make_observation(rng) for _ in range(count)]
        return [obs | {"date": obs["date"].isoformat()} for obs in observations]

    dates = [
        None,
        "1999-02-30T00:00:00",
        "1999-01-01",
        "1999-01-01 00:00:00",
        "1999-1-1T0:0:0",
    ]
    dates += ["1999-01-01T24:00:00", "1999-01-01T00:00:00Z", "2004-11-02T00:30:00"]
    edge_cases = [{"date": date, "datatype": "PRCP", "value": 5} for date in dates] + [
        {},
        None,
    ]
    page = serialize_page(make_records(15))
    requests = [
        (
            "odd:1",
            [
                page,
                page,
                serialize_page(make_records(15), 16),
                serialize_page(make_records(9), 16),
            ],
        ),
        (
            "odd:2",
            [serialize_page(make_records(15)), page[:-2], page[: len(page) // 2]],
        ),
        ("odd:2", [f" \n{serialize_page(edge_cases, count=None)}\n"]),
        ("odd:3", ["{}", " { \n } ", None]),
        (
            "odd:3",
            [
                "",
                "null",
                "7",
                "<html>",
                '{"status": "429"}',
                serialize_page(None),
                f"[{page}]",
            ],
        ),
        (
            "odd:3",
            [page + " junk", page + page, f"{page},{page}", page.replace('"', "'")],
        ),
        (
            "odd:4",
            [
                serialize_page(make_records(20), offset=None),
                serialize_page([], count=0),
            ],
        ),
        ("odd:unlisted", [serialize_page(make_records(15))]),
    ]
    responses = [
        (i, code, body) for i, (code, pages) in enumerate(requests) for body in pages
    ]
    return [
        (
            _FIRST_ID + page_idx,
            _FIRST_ID + request_idx,
            code,
            datetime(2020, 3, 1),
            body,
        )
        for page_idx, (request_idx, code, body) in enumerate(responses)
    ]


def _make_readings(rng: Random) -> list[dict]:
    def reading(code: str, **overrides: object) -> dict:
        reported_at = datetime(2020, 3, 1) + timedelta(
            hours=rng.choice([0, 23, 24, 700])
        )
        return (
            _make_observation(rng)
            | {"code": code, "reported_at": reported_at}
            | overrides
        )

    rows = [
        reading(code)
        for code in ["odd:1"] * 300 + ["odd:2", "odd:4", "odd:unlisted"] * 60
    ]
    rows += [reading("odd:3", datatype="PRCP", value=0.1) for _ in range(80)]
    rows += [reading("odd:snow", datatype="SNOW"), reading("odd:5", value=None)]
    return rows + rows[:20] + rows[:1] * 40


def make_edge_case_tables() -> dict[str, list]:
    """Generate deterministic rows for every input table, keyed by table name."""
    rng = Random(7)
    locations = [
        ("Land 01", "odd:1"),
        ("Land 01", "odd:2"),
        ("Land 02", "odd:3"),
        ("", "odd:4"),
    ]
    locations += [
        ("Land 03", "odd:5"),
        ("Old Land", "odd:6"),
        ("Côte d'Or, Rep", "odd:7"),
    ]
    return {
        **_make_long_tables(rng),
        **_make_downloads(rng),
        "weather_pages": _make_pages(rng),
        "station_readings": _make_readings(rng),
        "location_codes": locations,
    }
