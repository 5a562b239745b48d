"""Test forecasting models against single-series reference implementations and simulated processes."""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import product
from statistics import NormalDist, median

import numpy as np
import pytest
from pytest import approx

from furrow.forecasting import (
    arima,
    baselines,
    ensemble,
    holt,
    planning,
    queries,
    scenarios,
    trend,
)
from furrow.forecasting.series import Series
from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, create_df, run_sql_statement

TENTHS = [tenth / 10 for tenth in range(11)]
_rng = np.random.default_rng(5)


def index_by_year(start_year, values):
    return {start_year + offset: int(value) for offset, value in enumerate(values)}


EDGE_CASE_SERIES = [
    index_by_year(2003, [500] * 22),
    index_by_year(2003, [0] * 22),
    index_by_year(2003, range(1000, 3200, 100)),
    index_by_year(2003, [7 * t * t - 50 * t for t in range(22)]),
    index_by_year(2003, [100] * 18 + [900, 0, 0, 0]),
    index_by_year(2003, [10, 90] * 11),
    index_by_year(2003, 10**12 + _rng.normal(0, 10**9, 22).cumsum()),
    index_by_year(2012, _rng.normal(0, 50, 13)),
    index_by_year(1990, _rng.normal(900, 50, 12)),
    index_by_year(2013, _rng.normal(900, 50, 12)),
    {year: year % 7 * 40 + year for year in range(1995, 2025, 2)},
    {2019: 40, 2021: -3},
    {2023: 5},
]


@pytest.fixture(scope="module")
def histories(data_dirs):
    """Return the sample sales series by market ID, plus the edge cases under negative IDs."""
    sales_by_market = defaultdict(dict)
    for market, _, year, units, *_ in run_sql_statement(
        data_dirs["sample"], "sales_series"
    ):
        sales_by_market[market][year] = units
    return {
        **sales_by_market,
        **{-i: series for i, series in enumerate(EDGE_CASE_SERIES, start=1)},
    }


@pytest.fixture(scope="module")
def run(spark, histories, tmp_path_factory):
    """Return a function that runs a query on ``histories`` and caches its rows, grouped by market."""
    sales_rows = [
        (market * 10_000 + year, market, None, year, None, units, None, None)
        for market, series in histories.items()
        for year, units in series.items()
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("series"), {"annual_sales": sales_rows}
    )
    cache = {}

    def get_rows_by_market(query):
        if query not in cache:
            cache[query] = {}
            for row in sorted(
                query(spark, data_dir).collect(), key=lambda row: row[:2]
            ):
                cache[query].setdefault(row.market_id, []).append(row)
        return cache[query]

    return get_rows_by_market


def create_series(spark, *histories):
    rows = [
        (key, *point)
        for key, series in enumerate(histories)
        for point in series.items()
    ]
    return Series(
        create_df(spark, "market_id bigint, year_start int, units_sold bigint", rows)
    )


def training(series, cutoff=2021):
    years = sorted(year for year in series if year <= cutoff)
    return (years[-1] if years else None), [series[year] for year in years]


def can_fit(values):
    return len(values) >= 10 and len(set(values)) > 1


def expected_mape(pairs):
    errors = [
        abs(actual - forecast) / abs(actual) * 100
        for actual, forecast in pairs
        if actual
    ]
    return approx(sum(errors) / len(errors), abs=1e-6) if errors else None


def check_and_yield_fitted_markets(results, histories):
    """Check common model invariants and yield (last year, training values, rows) per fitted market."""
    assert set(results) == {
        market for market, series in histories.items() if training(series)[1]
    }
    for market, rows in results.items():
        last_year, values = training(histories[market])
        assert [row.year_start for row in rows] == list(range(2022, 2027))
        for row in rows:
            assert (row.n_train, row.actual) == (
                len(values),
                histories[market].get(row.year_start),
            )
            assert row.status == ("fitted" if can_fit(values) else "fallback")
            if not can_fit(values):
                assert row.forecast == approx(
                    values[-1] * 1.02 ** (row.year_start - last_year)
                )
                assert row[6] is None
        if can_fit(values):
            yield last_year, values, rows


def holt_errors(values, alpha, beta, level, slope):
    errors = []
    for value in values:
        errors.append(value - level - slope)
        new_level = alpha * value + (1 - alpha) * (level + slope)
        level, slope = new_level, beta * (new_level - level) + (1 - beta) * slope
    return np.array(errors), level, slope


def least_squares(target, *columns):
    design = np.column_stack(columns)
    coefficients = np.linalg.lstsq(design, target)[0]
    return np.sum((target - design @ coefficients) ** 2), coefficients


def test_holt_matches_reference_and_is_no_worse_than_grid_search(run, histories):
    def compute_min_sse(values, alpha, beta):
        state_responses = [
            holt_errors([0] * len(values), alpha, beta, *unit)[0] for unit in np.eye(2)
        ]
        return least_squares(
            holt_errors(values, alpha, beta, values[0], 0)[0], *state_responses
        )[0]

    for last_year, values, rows in check_and_yield_fitted_markets(
        run(queries.holt_forecast), histories
    ):
        fit = rows[0]
        errors, level, slope = holt_errors(values, *fit[6:10])
        assert 0 <= fit.beta <= fit.alpha <= 1
        assert fit.sse == approx(errors @ errors, rel=1e-8, abs=1e-6)
        best_grid_sse = min(
            compute_min_sse(values, a, b) for a, b in product(TENTHS, TENTHS) if b <= a
        )
        assert fit.sse <= best_grid_sse * (1 + 1e-8) + 1e-3
        for row in rows:
            assert row.forecast == approx(
                level + (row.year_start - last_year) * slope, abs=1e-6
            )
        assert fit.mape == expected_mape((row.actual, row.forecast) for row in rows)


def arima_errors(diffs, c, phi, theta):
    errors = [0.0]
    for prev, curr in zip(diffs, diffs[1:]):
        errors.append(curr - c - phi * prev - theta * errors[-1])
    return np.array(errors)


def test_arima_matches_reference_and_is_no_worse_than_grid_search(run, histories):
    def compute_min_sse(diffs, phi, theta):
        errors = arima_errors(diffs, 0, phi, theta)
        const_response = arima_errors([0] * len(diffs), 1, 0, theta)
        return np.sum(
            (
                errors
                - const_response * (errors @ const_response) / sum(const_response**2)
            )
            ** 2
        )

    grid = [tenth / 10 for tenth in range(-9, 10)]
    for last_year, values, rows in check_and_yield_fitted_markets(
        run(queries.arima_forecast), histories
    ):
        fit, diffs = rows[0], np.diff(values).tolist()
        errors = arima_errors(diffs, fit.c, fit.phi, fit.theta)
        assert abs(fit.phi) < 1 and abs(fit.theta) < 1
        assert fit.sse == approx(errors @ errors, rel=1e-8, abs=1e-6)
        best_grid_sse = min(
            compute_min_sse(diffs, *params) for params in product(grid, grid)
        )
        assert fit.sse <= best_grid_sse * (1 + 1e-8) + 1e-3
        expected = {last_year: values[-1]}
        diff = diffs[-1]
        error = errors[-1]
        for year in range(last_year + 1, 2027):
            diff = fit.c + fit.phi * diff + fit.theta * error
            error = 0
            expected[year] = expected[year - 1] + diff
        for row in rows:
            assert row.forecast == approx(expected[row.year_start], abs=1e-6)


def test_auto_arima_aic_is_no_worse_than_random_walk_with_drift(run, histories):
    arima_mapes, drift_mapes = [], []
    for last_year, values, rows in check_and_yield_fitted_markets(
        run(queries.auto_arima_forecast), histories
    ):
        fit, diffs = rows[0], np.diff(values)
        drift_forecasts = [
            values[-1] + diffs.mean() * (row.year_start - last_year) for row in rows
        ]
        assert 0 <= fit.p <= 3 and 0 <= fit.q <= 3
        assert fit.mape == expected_mape((row.actual, row.forecast) for row in rows)
        if diffs.var():
            assert (
                fit.aic
                <= len(diffs) * (math.log(2 * math.pi * diffs.var()) + 1) + 4 + 1e-6
            )
        if fit.p == fit.q == 0:
            assert [row.forecast for row in rows] == approx(drift_forecasts)
        if fit.mape is not None:
            arima_mapes.append(fit.mape)
            drift_mapes.append(
                expected_mape(
                    zip((row.actual for row in rows), drift_forecasts)
                ).expected
            )
    assert median(arima_mapes) <= 1.15 * median(drift_mapes)


def simulate_arima(ar, ma, length, count):
    """Simulate series whose first differences follow the given ARMA process with a mean of 3."""
    shocks = np.random.default_rng(11).normal(0, 10, (length + 50, count))
    diffs = np.zeros_like(shocks)
    for t in range(3, len(shocks)):
        diffs[t] = shocks[t] + sum(coef * diffs[t - 1 - k] for k, coef in enumerate(ar))
        diffs[t] += sum(coef * shocks[t - 1 - k] for k, coef in enumerate(ma))
    return (diffs[50:] + 3).cumsum(axis=0)


def test_first_order_parameters_are_recovered():
    fit = arima.estimate_first_order(simulate_arima([0.6], [0.3], length=400, count=40))
    assert [np.median(fit[name]) for name in ("phi", "theta")] == approx(
        [0.6, 0.3], abs=0.04
    )


@pytest.mark.parametrize(("ar", "ma"), [([0.5, -0.6], []), ([], [0.7]), ([0.7], [0.5])])
def test_auto_arima_selects_true_order_most_often(ar, ma):
    with np.errstate(over="ignore"):
        fit = arima.estimate_best_order(simulate_arima(ar, ma, length=150, count=60))
    orders = list(zip(fit["p"], fit["q"]))
    assert max(orders, key=orders.count) == (len(ar), len(ma))
    is_true_order = (fit["p"] == len(ar)) & (fit["q"] == len(ma))
    coefficients = np.vstack([fit["ar"][: len(ar)], fit["ma"][: len(ma)]])[
        :, is_true_order
    ]
    assert np.median(coefficients, axis=1) == approx(ar + ma, abs=0.08)


def test_auto_arima_aic_uses_exact_likelihood():
    values = simulate_arima([0.5, -0.6], [0.4], length=19, count=30)
    fit = arima.estimate_best_order(values)
    for i, diffs in enumerate(np.diff(values, axis=0).T):
        impulse = np.concatenate([[1], fit["ma"][:, i], np.zeros(600)])
        for t in range(1, len(impulse)):
            impulse[t] += sum(
                coef * impulse[t - 1 - k] for k, coef in enumerate(fit["ar"][:t, i])
            )
        n, centered = len(diffs), diffs - diffs.mean()
        autocovariance = np.array(
            [impulse[k:] @ impulse[: len(impulse) - k] for k in range(n)]
        )
        covariance = autocovariance[np.abs(np.subtract.outer(range(n), range(n)))]
        variance = centered @ np.linalg.solve(covariance, centered) / n
        deviance = (
            n * (math.log(2 * math.pi * variance) + 1)
            + np.linalg.slogdet(covariance)[1]
        )
        assert fit["aic"][i] == approx(
            deviance + 2 * (fit["p"][i] + fit["q"][i] + 2), abs=0.01
        )


def test_auto_arima_outperforms_drift_on_cyclical_series(spark):
    values = simulate_arima([0.3, -0.8], [], length=41, count=150).round() + 5000
    series = create_series(spark, *(index_by_year(1982, column) for column in values.T))
    rows = arima.auto_arima_forecast(series, 2021, 2022).collect()
    drift_errors = values[-1] - values[-2] - np.diff(values[:-1], axis=0).mean(axis=0)
    assert sum((row.actual - row.forecast) ** 2 for row in rows) < 0.6 * sum(
        drift_errors**2
    )


def reference_dickey_fuller(values):
    values = np.array(values, dtype=float)
    values = (values - values.mean()) / (values.std() or 1)
    n, diffs = len(values), np.diff(values)
    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)

    def build_regression(lag, start):
        rows = [[values[t], 1, *diffs[t - lag : t]] for t in range(start, n - 1)]
        return diffs[start:], np.array(rows)

    def compute_aic(lag):
        target, design = build_regression(lag, max_lag)
        return len(target) * math.log(least_squares(target, design)[0]) + 2 * lag

    if (
        np.linalg.matrix_rank(
            np.column_stack(build_regression(max_lag, max_lag)), 1e-10
        )
        < max_lag + 3
    ):
        return None
    lag = min(range(max_lag + 1), key=compute_aic)
    target, design = build_regression(lag, lag)
    sse, coefficients = least_squares(target, design)
    variance = sse / (len(target) - lag - 2) * np.sum(np.linalg.pinv(design)[0] ** 2)
    return lag, len(target), coefficients[0] / math.sqrt(variance)


def test_dickey_fuller_matches_reference(run, histories):
    results = run(queries.adf_stationarity)
    assert set(results) == set(histories)
    for market, rows in results.items():
        level = training(histories[market], cutoff=9999)[1]
        transforms = {
            "difference": np.diff(level),
            "growth": [curr / prev - 1 for prev, curr in zip(level, level[1:]) if prev],
            "level": level,
        }
        for row, (name, values) in zip(rows, transforms.items(), strict=True):
            assert (row.transform, row.n) == (name, len(values))
            expected = reference_dickey_fuller(values) if len(values) >= 10 else None
            if expected is None:
                assert row[3:] == (None,) * 6, row
                continue
            assert row[3:6] == approx(expected, rel=1e-5), row
            tau, n_obs = row.adf_statistic, row.n_obs
            small_p_z = 2.1659 + 1.4412 * tau + 0.038269 * tau**2
            large_p_z = 1.7339 + 0.93202 * tau - 0.12745 * tau**2 - 0.010368 * tau**3
            p_value = NormalDist().cdf(small_p_z if tau <= -1.61 else large_p_z)
            assert row.p_value == approx(
                0 if tau < -18.83 else 1 if tau > 2.74 else p_value
            )
            critical_value = (
                -2.86154 - 2.8903 / n_obs - 4.234 / n_obs**2 - 40.04 / n_obs**3
            )
            assert (row.critical_5pct, row.is_stationary) == (
                approx(critical_value),
                row.p_value < 0.05,
            )


def test_holt_scenario_bands_use_backtest_mape(run, histories):
    def run_holt(cutoff, end_year):
        return run(
            lambda *args: holt.holt_forecast(
                queries.market_sales(*args), cutoff, end_year
            )
        )

    forecasts = run_holt(2022, 2026)
    backtest = run_holt(2020, 2022)
    results = run(queries.holt_forecast_scenarios)
    assert set(results) == set(forecasts)
    for market, rows in results.items():
        both_fitted = all(
            can_fit(training(histories[market], year)[1]) for year in (2020, 2022)
        )
        for row, forecast_row in zip(rows, forecasts[market][-2:], strict=True):
            assert row[1:5] == (*forecast_row[1:4], forecast_row.forecast)
            assert row.mape == (backtest[market][0].mape if both_fitted else 8)
            assert row.band_pct == max(row.mape or 8, 4)
            factors = [0.94, 1.06, 1 - row.band_pct / 100, 1 + row.band_pct / 100]
            scenario_values = [row.bear, row.bull, row.lower_bound, row.upper_bound]
            assert scenario_values == approx([row.base * factor for factor in factors])
            parsed_bounds = [
                float(text.removesuffix("L")) * 1e5
                for text in row.band_text.split(" – ")
            ]
            assert parsed_bounds == approx(scenario_values[2:], abs=500.01)


def test_ensemble_is_weighted_average_of_component_forecasts(run):
    def build_report(spark, data_dir):
        sales = queries.market_sales(spark, data_dir)
        return ensemble.forecast_report(
            ensemble.ensemble_forecast(sales, 2021, [2025, 2026])
        )

    holt_results = run(queries.holt_forecast)
    arima_results = run(queries.auto_arima_forecast)
    quadratic_results = run(queries.quadratic_forecast)
    comparison = run(queries.forecast_comparison)
    assert set(run(build_report)) == set(holt_results)
    for market, rows in run(build_report).items():
        assert [row.fiscal_year for row in rows] == ["2025-26", "2026-27"]
        (accuracy,) = run(queries.forecast_model_accuracy)[market]
        for mape, model_results in zip(accuracy[3:5], (holt_results, arima_results)):
            assert mape == expected_mape(
                (row.actual, row.forecast) for row in model_results[market]
            )
        for i, row in zip((-2, -1), rows):
            forecasts = [
                holt_results[market][i].forecast,
                arima_results[market][i].forecast,
            ]
            assert [row.hw_units, row.arima_units] == [
                int(value) for value in forecasts
            ]
            assert (row.n_train, row.status) == holt_results[market][i][2:4]
            report_values = [
                row.poly_units,
                row.ensemble_units,
                row.lower_bound,
                row.upper_bound,
            ]
            if market not in quadratic_results:
                assert (
                    report_values == [None] * 4
                    and comparison[market][i].band_text is None
                )
                continue
            quadratic = quadratic_results[market][i].forecast
            weighted_avg = 0.45 * forecasts[0] + 0.35 * forecasts[1] + 0.20 * quadratic
            assert report_values == [
                int(value)
                for value in (
                    quadratic,
                    weighted_avg,
                    weighted_avg * 0.92,
                    weighted_avg * 1.08,
                )
            ]
            assert int(comparison[market][i].ensemble_text.replace(",", "")) == approx(
                weighted_avg, abs=0.5
            )


def test_accuracy_report_scores_fallback_forecasts_on_all_holdout_years(spark):
    # Constant 2% growth from 10,000 gives 10,200 for 2022 and 11,261.62 for 2027.
    sales = create_series(spark, {2021: 10_000, 2022: 12_000, 2027: 5_000})
    expected = approx((15 + 125.2325) / 2, abs=1e-3)
    for years in ([2025, 2026], [2022]):
        report = ensemble.accuracy_report(
            ensemble.ensemble_forecast(sales, 2021, years), years[0]
        )
        assert report.first()[2:5] == ("fallback", expected, expected)
    assert arima.auto_arima_forecast(sales, 2021, 2026).first().mape == approx(15)
    assert holt.holt_forecast(sales, 2021, 2026).first().mape == 8


def test_tighter_tolerance_does_not_change_selected_order(histories):
    train_series = [
        values for _, values in map(training, histories.values()) if can_fit(values)
    ]
    max_length = max(map(len, train_series))
    matrix = np.array(
        [[np.nan] * (max_length - len(values)) + values for values in train_series]
    ).T.copy()
    with np.errstate(all="ignore"):
        default_fit, tight_fit = (
            arima.estimate_best_order(matrix, arima.TOLERANCE / n) for n in (1, 100)
        )
    assert all(np.array_equal(default_fit[order], tight_fit[order]) for order in "pq")


@pytest.mark.parametrize("forecast", [holt.holt_forecast, arima.auto_arima_forecast])
def test_fit_is_independent_of_other_series_in_batch(spark, forecast):
    random_walks = np.random.default_rng(2).normal(20, 90, (60, 19)).cumsum(axis=1)
    batch = create_series(spark, *(index_by_year(2003, walk) for walk in random_walks))
    single_series_rows = forecast(
        create_series(spark, index_by_year(2003, random_walks[0])), 2021, 2023
    ).collect()
    assert single_series_rows == [
        row for row in forecast(batch, 2021, 2023).collect() if row.market_id == 0
    ]


def test_series_supports_custom_key_period_and_value_columns(spark):
    rows = [
        (brand, None, month, 2.5 * month + 1)
        for brand in "ab"
        for month in range(1, 37)
    ]
    monthly_df = create_df(
        spark, "brand string, size int, month bigint, price double", rows
    )
    series = Series(monthly_df, ["brand", "size"], "month", "price")
    for forecast in (
        holt.holt_forecast,
        arima.arima_forecast,
        arima.auto_arima_forecast,
    ):
        forecast_df = forecast(series, 36, 37).select(
            "brand", "size", "month", "forecast"
        )
        assert_same_rows(
            forecast_df.collect(), [("a", None, 37, 93.5), ("b", None, 37, 93.5)]
        )


def fit_exact_polynomial(points, degree):
    """Fit a least-squares polynomial with exact fractions, using Gram-Schmidt orthogonalization."""
    years = [*points, 2025, 2026]

    def project(target, vector):
        coef = sum(target[y] * vector[y] for y in points) / sum(
            vector[y] ** 2 for y in points
        )
        return {year: coef * vector[year] for year in years}

    basis = []
    for power in range(degree + 1):
        monomial = {year: Fraction(year) ** power for year in years}
        projections = [project(monomial, vector) for vector in basis]
        basis.append(
            {
                year: monomial[year] - sum(proj[year] for proj in projections)
                for year in years
            }
        )
    components = [project(points, vector) for vector in basis]
    return {year: sum(component[year] for component in components) for year in years}


@pytest.mark.parametrize(
    ("query", "degree", "cutoff"),
    [(queries.linear_forecast, 1, 2022), (queries.quadratic_forecast, 2, 2021)],
)
def test_trend_forecasts_match_exact_polynomial_fit(
    run, histories, query, degree, cutoff
):
    for market, series in histories.items():
        points = {year: units for year, units in series.items() if year <= cutoff}
        assert (market in run(query)) == (len(points) > degree)
        if len(points) > degree:
            curve, mean = fit_exact_polynomial(points, degree), fit_exact_polynomial(
                points, 0
            )
            ss_res, ss_tot = (
                sum((points[y] - f[y]) ** 2 for y in points) for f in (curve, mean)
            )
            for row in run(query)[market]:
                assert row.forecast == approx(
                    float(curve[row.year_start]), rel=1e-10, abs=1e-7
                )
                assert row.r2 == approx(
                    float(1 - ss_res / ss_tot) if ss_tot else 1, abs=1e-9
                )


def test_quadratic_trend_extrapolates_exactly_with_missing_years(spark):
    def evaluate_quadratic(year):
        return 3 * year**2 - 11_000 * year + 17

    series = create_series(
        spark, {year: evaluate_quadratic(year) for year in (2003, 2004, 2009, 2020)}
    )
    rows = trend.trend_forecast(series, 2, 2021, [2025, 2026]).collect()
    assert {row.year_start: row.forecast for row in rows} == {
        y: evaluate_quadratic(y) for y in (2025, 2026)
    }
    assert rows[0].r2 == approx(1)
    with pytest.raises(ValueError, match="degree"):
        trend.trend_forecast(series, 3, 2021, [2025])


def test_drift_forecast_anchors_on_peak_or_latest_value(spark):
    sales_in_thousands = np.array([990, 874, 735, 891, 939, 932, 918, 912])
    sales = create_series(spark, index_by_year(2017, sales_in_thousands * 1000))
    from_peak = baselines.drift_forecast(sales, since=2020).first()
    assert from_peak[1:] == (2025, 974_400, 946_401, 902_540, 1_046_260, 35_400, 71_860)
    assert (
        baselines.drift_forecast(sales, 2020, anchor="latest").first().delta_forecast
        == 947_400
    )
    from_older_peak = baselines.drift_forecast(sales, 2020, anchor_since=2010).first()
    assert from_older_peak.delta_forecast == 1_025_400


def test_scenario_bands_apply_minimum_and_default_width(spark):
    forecast_df = create_df(
        spark, "base double, mape double", [(1, mape) for mape in (None, 0, 2.5, 6.8)]
    )
    assert [
        row.band_pct for row in scenarios.with_scenarios(forecast_df).collect()
    ] == [8, 8, 4, 6.8]


def test_penetration_upside_truncates_to_integers_at_each_step(spark):
    schema = (
        "market_id int, zone_id int, state string, share_pct double, vehicles_per_kha double, "
        "national_avg_kha double, cagr_forecast_pct double"
    )
    markets = [(1, 1, "a", 3.2, 3.2, 6.4, 9.4), (2, 1, "b", 11.6, 0.0, 6.4, 1e12)]
    assert_same_rows(
        [
            row[3:]
            for row in planning.penetration_upside(
                create_df(spark, schema, markets)
            ).collect()
        ],
        [(29_184, 93_388, 64_204, 34_928, 64_204), (105_791, None, None, None, 64_204)],
    )
