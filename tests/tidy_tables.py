"""Small synthetic raw tables that pass both data quality gates."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq

from tests.awkward_tables import write_tables

ARRIVAL_TIME = datetime(2026, 1, 1)


def build_clean_tables() -> dict[str, list[tuple]]:
    """Build raw tables with one retail market per lead country and one production-only market."""
    countries = ["Avrenia", "Belmora", "Corvia"]
    land_use_lines = [
        f"1,'001,Corvia,1,Land,1,Area,{y},{y},ha,{y}.5,R," for y in range(1990, 2020)
    ] * 2
    return {
        "country_codes": [
            (i, name[:2].upper(), name) for i, name in enumerate(countries, 1)
        ],
        "markets": [
            (i, 1, name, name, name[:2].upper(), *[None] * 10)
            for i, name in enumerate(countries, 1)
        ],
        "annual_sales": [
            (
                y,
                1,
                f"{y}-{y - 1999:02}",
                y,
                y + 1,
                y * y % 900 + 5000,
                "Census",
                ARRIVAL_TIME,
            )
            for y in range(2003, 2025)
        ],
        "month_profile": [
            (1, m, f"Month {m}", 8.0 + (m > 8), "Any", None) for m in range(1, 13)
        ],
        "brand_shares": [
            (1, b, None, "Avrenia", 20.0, "20-50 HP", None, None) for b in "ABCDE"
        ],
        "segment_sales": [
            (y, 2, y, y, 900, 400, 50, None, "Census") for y in range(2010, 2026)
        ],
        "production": [
            (3, "Corvia", "CO", y, 900, 100, 800, None) for y in range(2010, 2025)
        ],
        "trade_flows": [
            (
                2015 + n % 10,
                1 + n % 3,
                "X",
                2,
                900.0,
                1000.0 + n,
                1000.0,
                1,
                ARRIVAL_TIME,
            )
            for n in range(120)
        ],
        "index_series": [
            (1, "equip_ppi", date(y, 1, 1), y / 20) for y in range(2000, 2026)
        ],
        "landed_files": [
            (
                1,
                "land_use",
                1,
                "land.csv",
                None,
                None,
                None,
                ARRIVAL_TIME,
                "\n".join(["Header", *land_use_lines]),
            )
        ],
    }


def write_inputs(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the raw tables as Parquet, with CSV copies alongside for the refresh jobs to read."""
    data_dir.mkdir(exist_ok=True)
    for path in list(Path(write_tables(data_dir, tables)).glob("*.parquet")):
        pyarrow.csv.write_csv(pq.read_table(path), path.with_suffix(".csv"))
    return str(data_dir)
