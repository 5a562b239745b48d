"""Annual sales forecast queries per market, computed from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from furrow.forecasting import (
    arima,
    baselines,
    holt,
    planning,
    scenarios,
    stationarity,
    trend,
)
from furrow.forecasting.ensemble import (
    accuracy_report,
    comparison_table,
    ensemble_forecast,
)
from furrow.forecasting.series import Series
from furrow.functions.fiscal import fiscal_label
from furrow.plans.dashboard.overview import FIRST_SHOWN
from furrow.plans.markets import sales_series
from furrow.sources.tables import read_table

# The fiscal years to forecast, by start year. The report holds out all years after 2021. The
# dashboard trains through 2022 and derives its error bands from a backtest trained through 2020.
FORECAST_YEARS = (2025, 2026)
REPORT_CUTOFF = 2021
DASHBOARD_CUTOFF = 2022
BACKTEST_CUTOFF = 2020


def market_sales(spark: SparkSession, data_dir: str) -> Series:
    """Load annual unit sales per market, with revisions applied."""
    return Series(sales_series(read_table(spark, data_dir, "annual_sales")))


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a linear trend forecast per market, with its slope and R-squared."""
    return trend.trend_forecast(
        market_sales(spark, data_dir), 1, DASHBOARD_CUTOFF, FORECAST_YEARS
    )


def quadratic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a quadratic trend forecast per market, with its R-squared."""
    sales = market_sales(spark, data_dir)
    return trend.trend_forecast(sales, 2, REPORT_CUTOFF, FORECAST_YEARS).drop("slope")


def backtest_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAPE of both trend models and flat growth on the two years after 2020."""
    return trend.backtest(
        market_sales(spark, data_dir), BACKTEST_CUTOFF, DASHBOARD_CUTOFF
    )


def flat_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each market's last training value at 2% annual growth for five years."""
    sales = market_sales(spark, data_dir).through(DASHBOARD_CUTOFF)
    label = fiscal_label("year_start").alias("fiscal_year")
    return baselines.flat_growth_forecast(sales, horizon=5).select(
        "market_id", "step", "year_start", label, "base_units", "forecast"
    )


def drift_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's sales from the recent peak and the mean change since 2020."""
    return baselines.drift_forecast(market_sales(spark, data_dir), since=2020)


def dashboard_drift_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's sales from the dashboard period's peak and the mean change since 2021."""
    dashboard_sales = market_sales(spark, data_dir).since(FIRST_SHOWN)
    return baselines.drift_forecast(
        dashboard_sales, since=2021, anchor_since=FIRST_SHOWN
    )


def growth_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's sales from the all-time peak and the mean growth rate since 2021."""
    return baselines.growth_rate_forecast(market_sales(spark, data_dir), since=2021)


def holt_fixed_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply Holt smoothing with fixed parameters per market and forecast two years ahead."""
    return holt.holt_smoothing(
        market_sales(spark, data_dir), alpha=0.5, beta=0.3, horizon=2
    )


def holt_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Holt model per market and forecast the holdout and future years."""
    return holt.holt_forecast(
        market_sales(spark, data_dir), REPORT_CUTOFF, FORECAST_YEARS[-1]
    )


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ARIMA(1, 1, 1) per market and forecast the holdout and future years."""
    sales = market_sales(spark, data_dir)
    return arima.arima_forecast(sales, REPORT_CUTOFF, FORECAST_YEARS[-1]).drop("mape")


def auto_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the lowest-AIC ARIMA(p, 1, q) per market and forecast the holdout and future years."""
    sales = market_sales(spark, data_dir)
    return arima.auto_arima_forecast(sales, REPORT_CUTOFF, FORECAST_YEARS[-1])


def adf_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each market's sales level, first difference and growth rate for stationarity."""
    return stationarity.adf_stationarity(market_sales(spark, data_dir))


def forecast_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trend forecasts per market with a backtest error band, bear/bull cases and growth."""
    sales = market_sales(spark, data_dir)
    return scenarios.trend_scenarios(
        sales, BACKTEST_CUTOFF, DASHBOARD_CUTOFF, FORECAST_YEARS
    )


def holt_forecast_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Holt forecasts per market with a backtest error band and bear/bull cases."""
    return scenarios.model_scenarios(
        market_sales(spark, data_dir),
        holt.HOLT,
        BACKTEST_CUTOFF,
        DASHBOARD_CUTOFF,
        FORECAST_YEARS,
    )


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three model forecasts and their ensemble, formatted for the report."""
    ensemble_df = ensemble_forecast(
        market_sales(spark, data_dir), REPORT_CUTOFF, FORECAST_YEARS
    )
    return comparison_table(ensemble_df)


def forecast_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Holt and ARIMA holdout errors and the quadratic trend's goodness of fit per market."""
    ensemble_df = ensemble_forecast(
        market_sales(spark, data_dir), REPORT_CUTOFF, FORECAST_YEARS
    )
    return accuracy_report(ensemble_df, FORECAST_YEARS[0])


def segment_mix_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each market's horsepower mix and apply it to the planned totals."""
    return planning.segment_mix_forecast(read_table(spark, data_dir, "segment_sales"))


def segment_plan_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each market's next two annual totals across five segments by planned share."""
    return planning.segment_plan(market_sales(spark, data_dir))


def penetration_upside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the upside of under-mechanised markets and project their sales two years ahead."""
    return planning.penetration_upside(read_table(spark, data_dir, "markets"))
