"""End-to-end tests for the jobs: restarts, reruns, quality gates and exports."""

import csv
import gzip
import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, desc, when

from furrow import cli
from furrow.jobs import dashboard, exports, feeds, layers, outlook, refresh, revisions
from furrow.jobs.queries import forecast_report_export
from furrow.quality.checks import QualityGateError
from furrow.sources.lineage import without_lineage
from furrow.sources.tables import read_table
from furrow.sources.warehouse import REPORTS, MissingTableError, Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    run_duckdb,
    run_sql_statement,
)
from tests.tidy_tables import build_clean_tables, write_inputs

FIRST = "2026-07-01T00:00:00Z"
SECOND = "2026-07-02T00:00:00Z"


def list_data_files(warehouse, *stages):
    return {
        path
        for layer in stages
        for path in Path(warehouse.root, layer).rglob("*.parquet")
    }


@pytest.fixture(scope="module")
def awkward_inputs(tmp_path_factory):
    """Write the edge-case tables without empty strings, which CSV would read back as null."""
    tables = {
        name: [tuple(None if value == "" else value for value in row) for row in rows]
        for name, rows in generate_edge_case_tables(seed=2).items()
    }
    return write_inputs(tmp_path_factory.mktemp("inputs"), tables)


@pytest.fixture(scope="module")
def restarted(spark, awkward_inputs, tmp_path_factory):
    """Refresh through silver, restart at gold and return the warehouse and pre-restart files."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("restarted")))
    refresh.run_refresh(
        warehouse, awkward_inputs, FIRST, last_stage="silver", enforce_gates=False
    )
    files = list_data_files(warehouse, "bronze", "silver", "gold")
    refresh.run_refresh(
        warehouse, "no input needed", SECOND, "gold", enforce_gates=False
    )
    return warehouse, files


def test_restart_does_not_rewrite_upstream_tables(restarted):
    warehouse, files_before_restart = restarted
    assert list_data_files(warehouse, "bronze", "silver") == files_before_restart
    runs = refresh.get_refresh_status(warehouse).collect()
    assert len(runs) == 23 and all(row.row_count > 0 for row in runs)
    expected = {("bronze", FIRST), ("silver", FIRST), ("gold", SECOND)}
    assert {(row.layer, row.run_time) for row in runs} == expected


@pytest.mark.parametrize("table", layers.CSV_TABLES)
def test_bronze_preserves_source_rows(restarted, awkward_inputs, table):
    _, source = run_duckdb(awkward_inputs, f"SELECT * FROM {table}")
    stored = restarted[0].read("bronze", table).collect()
    assert_same_rows(stored, [(*row, f"{table}.csv", FIRST, True) for row in source])


@pytest.mark.parametrize("table", [*layers.TABLES["silver"], *layers.TABLES["gold"]])
def test_stored_tables_match_reference_sql(restarted, awkward_inputs, table):
    stored = without_lineage(restarted[0].read(table.split("_")[0], table))
    if table == "silver_trade_flows":
        stored = stored.drop("net_weight_kg", "primary_value_usd")
        table = "named_trade_lines"
    assert_matches_statement(stored, awkward_inputs, table)


@pytest.mark.parametrize("report", ["silver_quality_gate", "gold_quality_gate"])
def test_gate_reports_are_stored(restarted, awkward_inputs, report):
    assert_matches_statement(restarted[0].read(REPORTS, report), awkward_inputs, report)


def test_failed_gate_leaves_published_tables_unchanged(warehouse, tmp_path):
    valid_inputs = write_inputs(tmp_path / "good", build_clean_tables())
    command = ["refresh", "--input", valid_inputs, "--warehouse", warehouse.root]
    options = ["--home-country", "Corvia", "--last-year", "2024"]
    assert cli.main([*command, *options]) == 0
    latest = warehouse.read("gold", "gold_price_vs_sales").orderBy(desc("year")).first()
    assert (latest.year, latest.home_units) == (2024, 800)
    gold_files = list_data_files(warehouse, "gold")
    assert warehouse.read("gold", "gold_monthly_demand").count() == 22 * 12

    invalid_inputs = write_inputs(
        tmp_path / "bad", {**build_clean_tables(), "brand_shares": []}
    )
    with pytest.raises(QualityGateError, match=r"checks: row_count of brands\.\*$"):
        refresh.run_refresh(warehouse, invalid_inputs, SECOND)
    assert list_data_files(warehouse, "gold") == gold_files
    assert warehouse.read("silver", "silver_brands").count() == 5

    published = {
        table: warehouse.location("gold", table) for table in layers.TABLES["gold"]
    }
    empty_brands = warehouse.read("silver", "silver_brands").limit(0)
    warehouse.replace("silver", "silver_brands", empty_brands)
    assert cli.main([*command, "--first-stage", "gold"]) == 1
    enforced_gate = partial(refresh.run_gate, warehouse, "gold", True)
    with pytest.raises(QualityGateError, match="row_count of brand_share"):
        layers.build_gold(warehouse, SECOND, gate=enforced_gate)
    assert {
        table: warehouse.location("gold", table) for table in published
    } == published
    assert gold_files <= list_data_files(warehouse, "gold")
    assert warehouse.read("gold", "gold_brand_share").count() == 5


def test_restart_rejects_layer_with_mixed_runs(spark, warehouse):
    warehouse.replace("silver", "silver_brands", spark.range(1), FIRST)
    warehouse.replace("silver", "silver_production", spark.range(1), SECOND)
    with pytest.raises(MissingTableError, match="restart at silver"):
        refresh.run_refresh(warehouse, "no input needed", SECOND, "gold")


def test_manifest_unions_single_series_files(warehouse, tmp_path):
    def write_source(series_id, text):
        (tmp_path / f"{series_id}.csv").write_text(text)
        return {
            "table": "index_series",
            "path": str(tmp_path / f"{series_id}.csv"),
            "schema": "observation_date date, value double",
            "multiline": False,
            "constants": {"zone_id": 7, "series_id": series_id},
        }

    manifest = tmp_path / "manifest.json"
    corn = write_source(
        "corn_ppi", "day,C\n2020-01-01,1.5\n2020-02-01,\n2020-03-01,2.5\n"
    )
    manifest.write_text(
        json.dumps([corn, write_source("farm_income", "day,I\n2020-01-01,90\n")])
    )
    inputs = write_inputs(tmp_path / "inputs", build_clean_tables())
    command = [
        "refresh",
        "--input",
        inputs,
        "--warehouse",
        warehouse.root,
        "--report-only",
    ]
    assert (
        cli.main([*command, "--manifest", str(manifest), "--last-stage", "silver"]) == 0
    )

    counts_by_file = (
        warehouse.read("bronze", "index_series").groupBy("_source_file").count()
    )
    assert dict(counts_by_file.collect()) == {"corn_ppi.csv": 3, "farm_income.csv": 1}
    (row,) = (
        warehouse.read("silver", "silver_annual_indices").where("year = 2020").collect()
    )
    assert (row.zone_id, row.avg_corn_ppi, row.net_farm_income_bn_usd) == (7, 2.0, 90.0)


def test_stage_fails_when_upstream_layer_is_missing(warehouse, awkward_inputs):
    command = ["feeds", "--input", awkward_inputs, "--warehouse", warehouse.root]
    assert cli.main([*command, "--first-stage", "silver"]) == 1


def test_feed_refresh_and_single_layer_rerun(warehouse, awkward_inputs):
    summary = feeds.run_feed_refresh(warehouse, awkward_inputs).collect()
    assert len(summary) == 16
    for row in summary:
        if row.table_name not in feeds.CSV_TABLES:
            stored = warehouse.read(row.layer, row.table_name)
            assert_matches_statement(stored, awkward_inputs, row.table_name)

    statuses = run_sql_statement(awkward_inputs, "response_load_report")
    for feed in feeds.RESPONSE_FEEDS:
        skipped = warehouse.read(REPORTS, f"skipped_{feed}_responses")
        assert_same_rows(
            skipped.select("file_id", "status").collect(),
            [
                (row[0], row[2])
                for row in statuses
                if row[1] == feed and row[2] != "loaded"
            ],
        )

    other_layer_files = list_data_files(warehouse, "bronze", "gold")
    rerun_summary = feeds.run_feed_refresh(
        warehouse, awkward_inputs, "silver", "silver"
    ).collect()
    assert_same_rows(rerun_summary, [row for row in summary if row.layer == "silver"])
    assert list_data_files(warehouse, "bronze", "gold") == other_layer_files


def test_json_export_contains_gold_rows_without_lineage(
    restarted, awkward_inputs, tmp_path
):
    command = ["export", "--warehouse", restarted[0].root, "--output", str(tmp_path)]
    assert cli.main(command) == cli.main([*command, "--single-file"]) == 0
    for table in layers.TABLES["gold"]:
        (json_path,) = (tmp_path / table).glob("*.json")
        records = [json.loads(line) for line in json_path.read_bytes().splitlines()]
        columns = without_lineage(restarted[0].read("gold", table)).columns
        assert {name for record in records for name in record} <= set(columns)
        rows = [[record.get(name) for name in columns] for record in records]
        assert_same_rows(rows, run_sql_statement(awkward_inputs, table))


def test_compressed_json_export_matches_plain_export(spark, tmp_path):
    def read_part_files():
        return [
            path.read_bytes() for path in sorted((tmp_path / "sales").glob("part-*"))
        ]

    df = spark.range(0, 4000, 1, 2).selectExpr(
        "id % 50 market_id",
        "'Mähdrescher 🚜' brand",
        "nullif(id % 4, 0) / 3 share",
        "true domestic",
    )
    exports.export_json(spark, {"sales": df}, str(tmp_path), plain=True)
    uncompressed = read_part_files()
    read_back = exports.export_json(spark, {"sales": df}, str(tmp_path))["sales"]
    assert list(map(gzip.decompress, read_part_files())) == uncompressed
    assert 5 * sum(map(len, read_part_files())) < sum(map(len, uncompressed))
    assert_same_rows(read_back.collect(), df.collect())


def test_forecast_export_writes_and_overwrites_four_reports(spark, data_dirs, tmp_path):
    def read_export(name):
        (csv_path,) = (tmp_path / name).glob("*.csv")
        with csv_path.open(encoding="utf-8", newline="") as csv_file:
            return list(csv.reader(csv_file))

    def stringify_rows(rows):
        return [["" if value is None else str(value) for value in row] for row in rows]

    data_dir = data_dirs["awkward"]
    command = [
        "forecast",
        "--data",
        data_dir,
        "--output",
        str(tmp_path),
        "--single-file",
    ]
    assert cli.main([*command, "--years", "2030"]) == cli.main(command) == 0
    totals = forecast_report_export(spark, data_dir)
    header, *rows = read_export("forecast_total")
    assert header == totals.columns
    assert_same_rows(rows, stringify_rows(totals.collect()))
    assert len(read_export("forecast_accuracy")) == 1 + len(rows) / 2
    queries = {
        "hp_segments": "segment_mix_forecast",
        "emerging_states": "penetration_upside",
    }
    for report, name in queries.items():
        _, *rows = read_export(f"forecast_{report}")
        assert_same_rows(rows, stringify_rows(run_sql_statement(data_dir, name)))


def test_outlook_runs_from_warehouse_or_existing_export(restarted, tmp_path):
    def read_export():
        (csv_path,) = (tmp_path / outlook.OUTLOOK).glob("*.csv")
        return sorted(csv_path.read_bytes().splitlines())

    command = ["outlook", "--output", str(tmp_path), "--single-file"]
    assert cli.main(command) == 1
    assert cli.main([*command, "--warehouse", restarted[0].root]) == 0
    first = read_export()
    assert cli.main(command) == 0
    assert read_export() == first and any(
        line.startswith(b"World,true,1,") for line in first
    )


def test_dashboard_options_rebuild_all_views(warehouse, tmp_path):
    def get_distinct(view, column):
        return {
            row[0]
            for row in warehouse.read(dashboard.LAYER, view).select(column).collect()
        }

    data_dir = write_inputs(tmp_path / "inputs", build_clean_tables())
    command = ["dashboard", "--data", data_dir, "--warehouse", warehouse.root]
    assert cli.main(command) == 0
    first, second = sorted(
        warehouse.read(dashboard.LAYER, "forecast_scenarios").collect()
    )
    assert (first.model, first.fiscal_year) == ("holt", "2025-26")
    assert first.growth_pct == round(
        (first.base / (2024 * 2024 % 900 + 5000) - 1) * 100, 1
    )
    assert second.growth_pct == round((second.base / first.base - 1) * 100, 1)

    year_args = ["--first-year", "2020", "--last-year", "2021"]
    state_args = ["--states", "Corvia"]
    forecast_args = ["--model", "linear", "--horizon", "1"]
    assert (
        cli.main(
            [*command, *year_args, *state_args, "--bands", "100+HP", *forecast_args]
        )
        == 0
    )
    assert get_distinct("latest_sales_card", "year_start") == {2021}
    assert get_distinct("selected_segment_trend", "year") == set(range(2020, 2026))
    assert get_distinct("selected_segment_mix", "hp_category") == {"100+HP"}
    assert get_distinct("selected_states_profile", "state") == {"Corvia"}
    assert get_distinct("forecast_scenarios", concat("model", "fiscal_year")) == {
        "linear2025-26"
    }


def test_delivery_upserts_are_order_independent(spark, warehouse, data_dirs):
    reports = read_table(spark, data_dirs["awkward"], "annual_sales")
    delivery = when(F.year("received_at") < 2016, 1).otherwise(2)
    for delivery_id in (2, 1, 2):
        revisions.upsert_revisions(
            warehouse, reports.where(delivery == delivery_id), delivery_id
        )
    expected = [
        (market, year, report, label, units, source, source and "rovisional" in source)
        + (1 if received_at.year < 2016 else 2,)
        for report, market, label, year, _, units, source, received_at in run_sql_statement(
            data_dirs["awkward"], "current_annual_reports"
        )
    ]
    assert_same_rows(
        revisions.current_annual_sales(warehouse).read().collect(), expected
    )


def test_cli_merges_delivery(warehouse, data_dirs):
    command = ["merge", "--delivery", "4", "--warehouse", warehouse.root, "--input"]
    assert cli.main([*command, f"{data_dirs['awkward']}/no_such_file"]) == 1
    assert cli.main([*command, f"{data_dirs['awkward']}/annual_sales.parquet"]) == 0
    stored = (
        revisions.current_annual_sales(warehouse).read().select("report_id", "delivery")
    )
    current_reports = run_sql_statement(data_dirs["awkward"], "current_annual_reports")
    assert_same_rows(stored.collect(), [(report[0], 4) for report in current_reports])


def test_cli_query_sql_and_status_commands(restarted, data_dirs, tmp_path, capsys):
    output_dir = str(tmp_path / "result")
    sql_path = tmp_path / "count.sql"
    args = [
        "query",
        "top_states_per_zone",
        "--data",
        data_dirs["sample"],
        "--output",
        output_dir,
    ]
    sql_path.write_text("SELECT concat('leaders: ', max(position)) FROM leaders")
    assert (
        cli.main(args)
        == cli.main(["sql", str(sql_path), "--table", "leaders", output_dir])
        == 0
    )
    assert cli.main(["status", "--warehouse", restarted[0].root, "gold"]) == 0
    stdout = capsys.readouterr().out
    assert (
        "leaders: 5" in stdout
        and "gold_brand_share" in stdout
        and "overwrite" in stdout
    )
