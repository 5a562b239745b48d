"""The main refresh pipeline from raw CSV to gold, with data quality gates."""

from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from furrow.jobs import layers
from furrow.jobs.settings import DEFAULTS, Settings
from furrow.operators.revisions import latest_per_key
from furrow.quality import gates
from furrow.quality.checks import apply_gate
from furrow.sources.inventory import table_inventory
from furrow.sources.lineage import LAYERS, layers_between
from furrow.sources.manifest import CsvSource, build_csv_manifest
from furrow.sources.tables import read_landed_files, read_tables
from furrow.sources.warehouse import REPORTS, MissingTableError, Warehouse

QUALITY_GATES = {"silver": gates.silver_gate, "gold": gates.gold_gate}


def run_refresh(
    warehouse: Warehouse,
    input_dir: str,
    run_time: str,
    first_stage: str = "bronze",
    last_stage: str = "gold",
    *,
    enforce_gates: bool = True,
    table_dir: str | None = None,
    sources: Collection[CsvSource] = (),
    settings: Settings = DEFAULTS,
) -> None:
    """Run the stages from ``first_stage`` through ``last_stage``.

    Stages exchange data only through stored tables, so an interrupted run can restart at the stage
    that failed. ``input_dir`` must contain a CSV source for every table not covered by ``sources``.
    The Parquet tables ``landed_files``, ``markets`` and ``country_codes`` are read from
    ``table_dir``, which defaults to ``input_dir``.

    Layers follow write-audit-publish, so readers still see the previous tables after a failed
    write or a ``QualityGateError`` from an enforced gate. When enforced, the silver gate also runs
    on a restart at gold, so gold is never built from silver tables that fail validation.
    """
    spark = warehouse.spark
    table_dir = table_dir or input_dir
    stages = layers_between(first_stage, last_stage)
    if "bronze" in stages:
        manifest = build_csv_manifest(input_dir, layers.CSV_TABLES, sources)
        landed_files = read_landed_files(spark, table_dir)
        layers.load_bronze(warehouse, manifest, run_time, landed_files)
    else:
        _require_single_run(warehouse, LAYERS[LAYERS.index(first_stage) - 1])
    if "silver" in stages:
        bronze = warehouse.read_all("bronze", layers.TABLES["bronze"])
        markets, country_codes = read_tables(
            spark, table_dir, "markets", "country_codes"
        )
        gate = partial(run_gate, warehouse, "silver", enforce_gates)
        layers.build_silver(
            warehouse, bronze, markets, country_codes, run_time, settings, gate
        )
    elif "gold" in stages and enforce_gates:
        silver = warehouse.read_available("silver", layers.TABLES["silver"])
        run_gate(warehouse, "silver", enforce_gates, silver)
    if "gold" in stages:
        gate = partial(run_gate, warehouse, "gold", enforce_gates)
        layers.build_gold(warehouse, run_time, settings, gate)


def run_gate(
    warehouse: Warehouse, layer: str, enforce: bool, tables: Mapping[str, DataFrame]
) -> None:
    """Validate a layer's tables, writing and logging the full report before raising any error."""
    report_table = f"{layer}_quality_gate"
    warehouse.replace(
        REPORTS, report_table, QUALITY_GATES[layer](warehouse.spark, tables)
    )
    apply_gate(warehouse.read(REPORTS, report_table), enforce)


def get_refresh_status(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count`` and latest load's ``run_time`` for each table in the refresh."""

    def get_layer_status(layer: str) -> DataFrame:
        inventory = table_inventory(warehouse, layer, layers.TABLES[layer])
        return inventory.join(
            _get_latest_loads(warehouse, layer), "table_name", "left"
        ).select(lit(layer).alias("layer"), "table_name", "row_count", "run_time")

    return reduce(DataFrame.union, map(get_layer_status, layers.TABLES))


def _get_latest_loads(warehouse: Warehouse, layer: str) -> DataFrame:
    loads = warehouse.history(layer).where(
        col("table_name").isin(*layers.TABLES[layer])
    )
    return latest_per_key(loads, ["table_name"], "version")


def _require_single_run(warehouse: Warehouse, layer: str) -> None:
    """Raise if the layer's tables were last loaded by different runs.

    An interrupted stage leaves a mix of new and stale tables that downstream stages must not use.
    """
    oldest, newest = (
        _get_latest_loads(warehouse, layer)
        .agg(F.min("run_time"), F.max("run_time"))
        .first()
    )
    if oldest != newest:
        raise MissingTableError(
            f"The {layer} run of {newest} did not finish; restart at {layer}."
        )
