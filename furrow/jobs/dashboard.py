"""Materialize the dashboard views for a given set of control values."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from furrow.forecasting import scenarios
from furrow.forecasting.queries import BACKTEST_CUTOFF, DASHBOARD_CUTOFF, FORECAST_YEARS
from furrow.forecasting.series import Series
from furrow.plans.dashboard import overview
from furrow.plans.markets import sales_series
from furrow.plans.silver.sales import BANDS
from furrow.sources.tables import read_tables
from furrow.sources.warehouse import Warehouse

LAYER = "dashboard"
HORIZONS = range(1, 6)
# View name -> SQL expressions for the (year, label, value) shown in its chart.
VIEW_METRIC_COLUMNS = {
    "latest_sales_card": ("year_start", "units_text", "change_pct"),
    "selected_segment_mix": ("year", "hp_category", "selected_share_pct"),
    "selected_segment_trend": ("year", "hp_category", "units_thousands"),
    "selected_states_profile": ("int(NULL)", "state", "share_pct"),
    "forecast_scenarios": ("year_start", "fiscal_year", "base"),
}


@dataclass(frozen=True)
class Controls:
    """User-selected filters and forecast options. Empty ``bands`` or ``states`` selects all."""

    first_year: int = overview.FIRST_SHOWN
    last_year: int = overview.LAST_SHOWN
    bands: Collection[str] = ()
    states: Collection[str] = ()
    model: str = "holt"
    horizon: int = 2

    def __post_init__(self) -> None:
        if not set(self.bands) <= set(BANDS):
            raise ValueError(f"The bands are {list(BANDS)}.")
        if self.model not in scenarios.MODELS or self.horizon not in HORIZONS:
            raise ValueError(
                f"The models are {scenarios.MODELS}, for {list(HORIZONS)} years."
            )


def refresh_views(
    warehouse: Warehouse, data_dir: str, controls: Controls = Controls()
) -> dict[str, int]:
    """Overwrite the five views and return their row counts.

    The views are published together, so readers never see views built from different controls.
    """
    annual_sales, segment_sales, markets = read_tables(
        warehouse.spark, data_dir, "annual_sales", "segment_sales", "markets"
    )
    sales = sales_series(annual_sales)
    first_year = controls.first_year
    last_year = controls.last_year
    years = range(FORECAST_YEARS[0], FORECAST_YEARS[0] + controls.horizon)
    views = {
        "latest_sales_card": lambda: overview.latest_sales_card(
            sales, first_year, last_year
        ),
        "selected_segment_mix": lambda: overview.segment_mix(
            segment_sales, controls.bands
        ),
        "selected_segment_trend": lambda: overview.segment_trend(
            segment_sales, first_year, controls.bands
        ),
        "selected_states_profile": lambda: overview.state_profiles(
            markets, controls.states
        ),
        "forecast_scenarios": lambda: scenarios.chosen_scenarios(
            Series(sales), controls.model, BACKTEST_CUTOFF, DASHBOARD_CUTOFF, years
        ),
    }
    return warehouse.replace_all(LAYER, views)


def read_view_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the union of the stored views as ``view_name, market_id, year, label, value``."""
    views = warehouse.read_all(LAYER, VIEW_METRIC_COLUMNS)
    metric_dfs = (
        views[name].selectExpr(f"'{name}'", "market_id", *VIEW_METRIC_COLUMNS[name])
        for name in views
    )
    return reduce(DataFrame.union, metric_dfs).toDF(
        "view_name", "market_id", "year", "label", "value"
    )
