"""Generate small synthetic raw tables that cover edge cases.

Values are sampled from short lists, so nulls, ties, duplicates, zeros and unmatched join keys are
all common.
"""

import csv
import io
import json
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from furrow.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

COUNTRIES = [
    "Avrenia",
    "Avrenia",
    "Belmora",
    "avrenia",
    "World",
    "Zed",
    "Ébor",
    "Orl",
    "Pym",
    None,
]
CODES = ["AV", "BE", "av", "NA", "WLD", "DD", "XX", None]
TEXTS = [
    "",
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "収穫",
]
NOTES = [*TEXTS, None]
SOURCES = [
    "Census",
    "Provisional",
    "provisional count",
    "PROVISIONAL",
    "Preliminary",
    "YTD",
    None,
]
YEARS = [*range(2012, 2026), 1999, None]
UNITS = [0, -5, 100, 100, 250, 1001, 4096, 77_777, None]
UNITS_WITH_INT_MAX = [*UNITS, 2**31 - 1]
SHARES = [0.0, 5.0, 15.0, 12.5, 8.3, 8.35, 11.6, 33.3, 0.125, -2.0, None]
SIZES = [0.0, 3.2, 6.4, 9.9, -1.0, None]
MONEY = [
    0.0,
    -0.0,
    -40.5,
    2.5,
    1_250_000.0,
    1_234_500_000.0,
    987_654_321.01,
    50_000.0,
    None,
]
ARRIVAL_TIMES = [
    datetime(year, 1, 1, 0, 0, 0, 123456) for year in (2012, 2015, 2019, 2022, 2026)
]
SERIES = (
    "equip_ppi equip_ppi_detail corn_ppi wheat_ppi farm_income rainfall_mm rainfall_normal_mm "
    "support_price arable_land_mha vehicle_density Farm_Income"
).split()
DAYS = [
    date(year, month, 1)
    for year in (1999, 2000, *range(2009, 2027))
    for month in (1, 12)
]
FISCAL_YEARS = [
    "2023-24",
    "2022-23",
    " 2021-22",
    "2023/24",
    "2023",
    "2020-2021",
    "FY2023-24",
    "",
]
BANDS = [
    "< 40 HP",
    " 40 < 100 HP ",
    "100+ HP",
    "100+ hp",
    "< 40 HP\xa0",
    "sub40HP",
    None,
]

# Per table: the number of rows to generate and the candidate values for each column.
RANDOM_TABLE_SPECS = {
    "annual_sales": (
        220,
        {
            "market_id": [*range(1, 7)] * 8 + [*range(7, 13), 99],
            "fiscal_year": ["20xx-yy", None],
            "year_start": [*YEARS, *range(2003, 2012)],
            "year_end": [*YEARS, *range(2004, 2013), 999],
            "total_units_sold": UNITS,
            "source": SOURCES,
            "received_at": ARRIVAL_TIMES,
        },
    ),
    "month_profile": (
        70,
        {
            "market_id": [1, 2, 3, 4, 8, 20, 99],
            "month": [*range(-3, 14), None],
            "month_name": ["May", "July", None],
            "avg_share_pct": SHARES,
            "season_label": ["Sowing", None],
            "notes": NOTES,
        },
    ),
    "brand_shares": (
        60,
        {
            "market_id": [*range(1, 12), 99],
            "brand": ["Arl", "arl", "Öst", "Others", None],
            "parent_company": ["Group", None],
            "country_of_origin": COUNTRIES,
            "market_share_2023_pct": SHARES,
            "hp_range_focus": [
                "18-64 HP",
                "11 - 22",
                "20–75",
                "5-9, 30-40",
                "1-99999999999",
                None,
            ],
            "key_models": ["M1, M2", None],
            "notes": NOTES,
        },
    ),
    "segment_sales": (
        110,
        {
            "market_id": [*range(6, 16), 98],
            "year": YEARS,
            "under_40hp_units": UNITS_WITH_INT_MAX,
            "hp40_to_100_units": UNITS_WITH_INT_MAX,
            "over_100hp_units": UNITS_WITH_INT_MAX,
            "hp_4wd_units": UNITS_WITH_INT_MAX,
            "total_2wd_4wd": UNITS_WITH_INT_MAX,
            "source": SOURCES,
        },
    ),
    "production": (
        120,
        {
            "market_id": range(1, 28),
            "country": COUNTRIES,
            "country_code": CODES,
            "year": YEARS,
            "vehicles_produced_units": UNITS_WITH_INT_MAX,
            "vehicles_exported_units": UNITS_WITH_INT_MAX,
            "domestic_sales_estimate": UNITS_WITH_INT_MAX,
            "notes": NOTES,
        },
    ),
    "trade_flows": (
        700,
        {
            "year": [2020, 2021, None],
            "reporter_code": [*range(21), None],
            "flow_code": ["X", "X", "X", "M", "x", "X ", None],
            "partner_code": [0, 1, 77, None],
            "net_wgt_kg": [1.5, 900.0, None],
            "fob_value_usd": MONEY,
            "primary_value_usd": MONEY,
            "qty": [0, -1, 1, 2, 7, None],
            "received_at": ARRIVAL_TIMES,
        },
    ),
    "index_series": (
        1100,
        {
            "zone_id": [1, 2, 3],
            "series_id": SERIES,
            "observation_date": [*DAYS, None],
            "value": [0.0, 100.005, 100.0, 105.0, 98.0, 102.885, 131.25, -4.45, None],
        },
    ),
    "fiscal_sales": (
        90,
        {
            "market_id": [1, 2, 3, 4, 5, 99],
            "fiscal_year": [*FISCAL_YEARS, None],
            "state": ["East", None],
            "vehicle_type": ["Haulers"] * 4 + ["haulers", "Haulers ", None],
            "value": [0, 3, 55, 9_999_999, None],
            "units": ["thousands"],
            "notes": NOTES,
        },
    ),
    "monthly_sales": (
        260,
        {
            "market_id": [*range(1, 9), 99],
            "year": [*range(2018, 2025), 0, 10_000, None],
            "month": [*range(14), None],
            "hp_category": BANDS,
            "drive_type": ["4WD", None],
            "units_sold": UNITS_WITH_INT_MAX,
            "received_at": ARRIVAL_TIMES,
        },
    ),
}
MARKET = {
    "zone_id": [1, 1, 2, 3, 9],
    "state": ["North", "South", "Others", "others", None],
    "country": COUNTRIES,
    "country_code": CODES,
    "share_pct": SHARES,
    "dominant_hp": ["30-40 HP", None],
    "key_crop": ["Rye"],
    "avg_farm_ha": SIZES,
    "irrigation_pct": [40, None],
    "smallholder_pct": [60],
    "vehicles_per_kha": SIZES,
    "national_avg_kha": SIZES,
    "net_sown_area_mha": SIZES,
    "cagr_forecast_pct": [9.4, -100.0, 0.0, None],
}

# Cases that random sampling is unlikely to produce: a market with only an undated report, a zone
# without any usable series, and markets with complete fiscal years of returns.
FIXED_ROWS = {
    "annual_sales": [(17, None, None, None, 5, None, ARRIVAL_TIMES[0])],
    "index_series": [(4, "agri_exports", None, None)],
    "monthly_sales": [
        (
            market,
            year,
            month,
            "< 40 HP",
            "2WD",
            (market * year + month * month) % 5,
            ARRIVAL_TIMES[2],
        )
        for market in (1, 2, 11)
        for year in (2018, 2019, 2020)
        for month in range(1, 13)
    ],
}
COUNTRY_CODES = [
    (0, "WLD", "World"),
    (1, "AV", "Avrenia"),
    (2, "BE", "Belmora"),
    (3, "EU", "Union"),
    (4, "NA", "Oskonia"),
    (5, None, "Free Port"),
    (6, "BA", None),
    (7, "DD", "Dorn"),
    (8, "DD", "Ádorn"),
    (9, "AV", "Avrenia"),
    *((code, f"C{code}", f"Land {code}") for code in range(10, 20)),
]

LANDED_FILE = {
    "feed": ["trade", "trade", "series", "series", "land_use", "value_chain"],
    "zone_id": [1, 2, 3, None],
    "file_name": ["download"],
    "series_id": ["equip_ppi"] * 4 + [None],
    "series_name": ["Prices", None],
    "http_status": [200] * 8 + [500, None],
    "landed_at": [datetime(2026, month, 1) for month in range(1, 7)],
}
AMOUNTS = [1_234_500_000, 2.5e9, "750000.25", " 12 ", "n/a", "NaN", 0, -3.5, True, None]
TRADE_RECORD = {
    "period": ["2023", 2024, " 2024 ", "2024.5", "soon", None],
    "reporterCode": [1, 2, "3", 4.0, 4.5, None],
    "reporterDesc": ["Avrenia", "World", "Süd", " padded", "Orl", None],
    "partnerDesc": ["Belmora", None],
    "primaryValue": AMOUNTS,
    "netWgt": AMOUNTS,
    "qty": [3, "8", 0.5, None],
    "cmdCode": ["8701", 8701],
    "flowCode": ["X", "X", "M", "x", None],
    "unknown": [{"nested": [1]}],
}
JANUARIES = [f"{year}-01-01" for year in (1999, 2000, *range(2018, 2025))]
OBSERVATION = {
    "date": [*JANUARIES, *JANUARIES, "2020-02-30", "2020-1-1", "2021-06-01", "", None],
    "value": [
        "131.255",
        "99",
        "104.5",
        " 101.5 ",
        "1e2",
        ".",
        "",
        "0",
        "-1",
        "Infinity",
        None,
    ],
}
LAND_RECORD = {
    "Area No": ["1", "x", ""],
    "Area No (M49)": ["'004"],
    "Area": ["Federal Republic of Avrenia", "Belmora", "Dorn", "Moon, The"],
    "Item No": ["410"],
    "Item": ["Arable land"],
    "Element No": ["31"],
    "Element": ["Area", "AREA", "Area ", "Share", ""],
    "Year No": ["1"],
    "Year": ["1989", "1990", "2020", "1992*", "99999999999"],
    "Unit": ["1000 ha"],
    "Value": ["2176.5", "0.5", "-3", "n/a", "NaN", ""],
    "Flag": ["R", ""],
    "Note": TEXTS,
}
STAGE_RECORD = {
    "stage": ["Ore", "007", " Farm ", ""],
    "players": TEXTS,
    "index_value_100": ["100", "12.5", "x"],
    "margin_pct": ["11", "-3", ""],
}


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every raw table to ``folder``. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        fields = [field.split() for field in schema.split(", ")]
        columns = {
            column: pa.array(
                [row[index] for row in tables.get(name, [])], ARROW_TYPES[dtype]
            )
            for index, (column, dtype) in enumerate(fields)
        }
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all raw tables, duplicating every seventh row where duplicates are allowed."""
    rng = random.Random(seed)
    files = [
        (*file, _generate_body(rng, file[0]))
        for file in _generate_rows(rng, 150, LANDED_FILE)
    ]
    tables = {
        "country_codes": COUNTRY_CODES,
        "markets": _add_row_ids(_generate_rows(rng, 24, MARKET)),
        "landed_files": _add_row_ids(files),
    }
    for name, (num_rows, columns) in RANDOM_TABLE_SPECS.items():
        rows = _generate_rows(rng, num_rows, columns) + FIXED_ROWS.get(name, [])
        if SCHEMAS[name].startswith("report_id"):
            rows = _add_row_ids(rows)
        tables[name] = rows + rows[::7]
        rng.shuffle(tables[name])
    return tables


def _generate_rows(rng: random.Random, num_rows: int, columns: dict) -> list[tuple]:
    return [
        tuple(rng.choice(values) for values in columns.values())
        for _ in range(num_rows)
    ]


def _add_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)]


def _generate_body(rng: random.Random, feed: str) -> str | None:
    if feed == "trade":
        return _generate_json_body(rng, "data", TRADE_RECORD)
    if feed == "series":
        return _generate_json_body(rng, "observations", OBSERVATION)
    return _generate_csv_body(rng, LAND_RECORD if feed == "land_use" else STAGE_RECORD)


def _generate_json_body(rng: random.Random, array_key: str, fields: dict) -> str | None:
    records = [
        {name: value for name, value in zip(fields, row) if rng.random() < 0.95}
        for row in _generate_rows(rng, 12, fields)
    ]
    body = json.dumps({"count": 1, array_key: records}, indent=rng.choice([None, 1]))
    # Synthetic responses that are deliberately malformed or have an unexpected structure.
    malformed_bodies = [
        body[:-9],
        body + " x",
        "<html>",
        None,
        "",
        "null",
        f"[{body}]",
        "{}",
    ]
    irregular_values = [
        [],
        None,
        "text",
        {"a": 1},
        [*records, 5, None, "x", [1]],
        [7, None],
    ]
    irregular_bodies = [json.dumps({array_key: value}) for value in irregular_values]
    return rng.choice(
        [body] * 20
        + malformed_bodies
        + irregular_bodies
        + [body.replace(array_key, array_key.upper())]
    )


def _generate_csv_body(rng: random.Random, fields: dict) -> str | None:
    rows = [
        rng.choice([r] * 8 + [r[:-2], (*r, "extra"), ()])
        for r in _generate_rows(rng, 10, fields)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(
        [fields, *rows]
    )
    body = rng.choice(["", "\N{BYTE ORDER MARK}", "\n"]) + buffer.getvalue()
    return rng.choice([body] * 6 + [body.rstrip("\r\n"), ",".join(fields), None])
