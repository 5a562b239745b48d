"""Incremental updates to annual sales between full refreshes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from furrow.functions.labels import contains_any
from furrow.plans.silver.sales import PROVISIONAL_ANNUAL
from furrow.sources.upsert import KeyedTable
from furrow.sources.warehouse import Warehouse


def current_annual_sales(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding the latest report for each market and year.

    It is partitioned by year because revisions affect only a few years.
    """
    return KeyedTable(
        warehouse,
        "silver",
        "current_annual_sales",
        schema=(
            "market_id bigint, year_start int, report_id bigint, fiscal_year string, "
            "total_units_sold bigint, source string, is_provisional boolean, delivery int"
        ),
        keys=["market_id", "year_start"],
        version="report_id",
        partition_by="year_start",
    )


def upsert_revisions(warehouse: Warehouse, reports: DataFrame, batch_id: int) -> None:
    """Upsert a batch of annual reports, keeping the latest report for each market and year.

    The upsert is idempotent and independent of batch order. Reports with a null ``year_start``
    are dropped.
    """
    changes = reports.where(col("year_start").isNotNull()).withColumns(
        {
            "is_provisional": contains_any("source", PROVISIONAL_ANNUAL),
            "delivery": lit(batch_id),
        }
    )
    current_annual_sales(warehouse).upsert(changes)
