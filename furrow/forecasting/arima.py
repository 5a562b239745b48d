"""ARIMA(p, 1, q) with a constant, estimated by conditional least squares (Box and Jenkins 1970).

Each first difference is ``c``, plus ``ar`` times lagged differences, plus ``ma`` times lagged
errors, plus an error term. The estimators return the coefficients and the latest differences and
residuals, newest first; Spark runs the forecast recursion from that state.
"""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    array_size,
    lit,
    sequence,
    zip_with,
)

from furrow.forecasting.batches import select_min_loss, inner
from furrow.forecasting.fitting import Model, fitted_forecast
from furrow.forecasting.series import Series
from furrow.functions.columns import record

MAX_ORDER = 3

# Maximum modulus of an inverse root. Short series tend to push roots onto the unit circle.
MAX_ROOT = 0.95
REFINEMENT_STEPS = (0.05, 0.025, 0.0125, 0.00625)
# Convergence threshold for either the SSE reduction (relative to the initial SSE) or the step size.
TOLERANCE = 1e-6

_STATE_SCHEMA = "c double, ar array<double>, ma array<double>, changes array<double>, errors array<double>"


def _invert_ma(values: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Recover the residuals by inverting the MA filter, assuming zero presample errors."""
    residuals = values + np.zeros(ma.shape[1:])
    for t in range(1, len(residuals) if len(ma) else 0):
        residuals[t] -= inner(ma[:t], residuals[t - 1 :: -1][: len(ma)])
    return residuals


def _lag_matrix(values: np.ndarray, n_lags: int) -> np.ndarray:
    """Stack lags 1 to ``n_lags`` of ``values``, zero-padded at the start."""
    lagged = np.zeros((n_lags, *values.shape))
    for lag in range(1, n_lags + 1):
        lagged[lag - 1, lag:] = values[:-lag]
    return lagged


def _regress_given_ma(diffs: np.ndarray, theta: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the minimum SSE for a fixed ``theta``, with its ``c``, ``phi`` and last residual.

    The residuals are linear in ``c`` and ``phi``, so both are solved in closed form.
    """
    terms = diffs[1:], diffs[:-1], np.ones((len(diffs) - 1, 1))
    y, y_lag, const = (_invert_ma(term[:, None], theta[None]) for term in terms)
    y_mean, y_lag_mean = (
        inner(const, term) / inner(const, const) for term in (y, y_lag)
    )
    y, y_lag = y - y_mean * const, y_lag - y_lag_mean * const
    # Constant lagged differences leave only floating-point noise to regress on.
    phi = np.where(
        np.ptp(diffs[:-1], axis=0) > 0, inner(y_lag, y) / inner(y_lag, y_lag), 0
    )
    phi = np.clip(phi, -MAX_ROOT, MAX_ROOT)
    residuals = y - phi * y_lag
    return inner(residuals, residuals), y_mean - phi * y_lag_mean, phi, residuals[-1]


def estimate_first_order(values: np.ndarray) -> dict[str, np.ndarray]:
    """Fit ARIMA(1, 1, 1) by grid search on ``theta`` in steps of 0.1, refined around the best."""
    diffs = np.diff(values, axis=0)
    theta = np.arange(-9, 10)[:, None] / 10
    for step in REFINEMENT_STEPS:
        (theta,) = select_min_loss(_regress_given_ma(diffs, theta)[0], theta)
        theta = np.clip(theta + step * np.array([[0], [-1], [1]]), -MAX_ROOT, MAX_ROOT)
    sse, *estimates = _regress_given_ma(diffs, theta)
    theta, sse, c, phi, last_residual = select_min_loss(sse, theta, sse, *estimates)
    state = {"c": c, "ar": phi[None], "ma": theta[None], "changes": diffs[-1:]}
    return {
        **state,
        "errors": last_residual[None],
        "phi": phi,
        "theta": theta,
        "sse": sse,
    }


def _is_stable(polynomial: np.ndarray) -> np.ndarray:
    """Check that inverse roots of ``1 + a1 B + a2 B^2 ...`` lie within ``MAX_ROOT`` (Schur-Cohn)."""
    stable = np.ones(polynomial.shape[1], dtype=bool)
    coefs = polynomial / MAX_ROOT ** np.arange(1, len(polynomial) + 1)[:, None]
    while len(coefs):
        coefs, reflection = coefs[:-1], coefs[-1]
        stable &= np.abs(reflection) < 1
        coefs = (coefs - reflection * coefs[::-1]) / (1 - reflection**2)
    return stable


def _compute_residuals(
    centred: np.ndarray, coefs: np.ndarray, p: int
) -> tuple[np.ndarray, ...]:
    """Return the coefficients, the inverse-MA-filtered values, the residuals and the SSE."""
    filtered = _invert_ma(centred, coefs[p:])
    residuals = filtered - inner(coefs[:p], _lag_matrix(filtered, p))
    return coefs, filtered, residuals, inner(residuals, residuals)


def _fit_arma(
    centred: np.ndarray, p: int, q: int, tolerance: float
) -> tuple[np.ndarray, ...]:
    """Fit ARMA(p, q) by damped Gauss-Newton and return ``ar``, ``ma`` and the residuals.

    Each series starts from a white noise model. A step is accepted only if it lowers the SSE and
    keeps the model stable. Converged series leave the active set, so each result is independent
    of the other series in the batch.
    """
    fit = _compute_residuals(centred, np.zeros((p + q, centred.shape[1])), p)
    damping = np.full(centred.shape[1], 0.1)
    min_improvement = tolerance * fit[-1]
    active = np.arange(centred.shape[1] if p + q else 0)
    while len(active):
        # NumPy sums a single column in a different order, so duplicate the last active series.
        active = np.resize(active, max(len(active), 2))
        coefs, filtered, residuals, sse = (array.take(active, axis=-1) for array in fit)
        jacobian = np.concatenate(
            [_lag_matrix(filtered, p), _lag_matrix(_invert_ma(residuals, coefs[p:]), q)]
        )
        ridge = np.eye(p + q)[..., None] * damping[active]
        normal_matrix = np.einsum("its,jts->ijs", jacobian, jacobian) + ridge
        gradient = np.einsum("its,ts->is", jacobian, residuals)
        step = np.linalg.solve(normal_matrix.T, gradient.T[..., None])[..., 0].T.copy()
        trial = _compute_residuals(centred.take(active, axis=-1), coefs + step, p)
        improvement = sse - trial[-1]
        accepted = (
            (improvement > 0) & _is_stable(-trial[0][:p]) & _is_stable(trial[0][p:])
        )
        for array, trial_array in zip(fit, trial):
            array[..., active[accepted]] = trial_array[..., accepted]
        damping[active] = np.maximum(
            damping[active] * np.where(accepted, 0.3, 8.0), 1e-6
        )
        converged = accepted & (improvement < min_improvement[active])
        active = active[~converged & (np.abs(step).max(axis=0) > tolerance)]
    coefs, _, residuals, _ = fit
    return coefs[:p], coefs[p:], residuals


def _deviance(
    centred: np.ndarray, n: np.ndarray, ar: np.ndarray, ma: np.ndarray
) -> np.ndarray:
    """Compute -2 * the exact Gaussian log-likelihood of the last ``n`` values (Durbin-Levinson).

    The likelihood is invariant under time reversal, so the recursion starts at the last value.
    """
    values = centred[::-1]
    # Use an FFT long enough for the autocovariances to decay before they wrap around.
    n_fft = 256 * (1 + len(values) // 64)

    def power_spectrum(polynomial: np.ndarray) -> np.ndarray:
        response = np.fft.rfft(np.insert(polynomial.T, 0, 1, axis=1), n_fft)
        return response.real**2 + response.imag**2

    autocov = np.fft.irfft(power_spectrum(ma) / power_spectrum(-ar))[
        :, : len(values)
    ].T.copy()
    predictor, variance = autocov[:0], autocov[0]
    weighted_sse = values[0] ** 2 / variance
    log_det = np.log(variance)
    for t in range(1, len(values)):
        reflection = (autocov[t] - inner(predictor, autocov[t - 1 : 0 : -1])) / variance
        predictor = np.vstack([predictor - reflection * predictor[::-1], reflection])
        variance = variance * (1 - reflection**2)
        weighted_sse += (
            (t < n)
            * (values[t] - inner(predictor, values[t - 1 :: -1])) ** 2
            / variance
        )
        log_det += (t < n) * np.log(variance)
    return n * (np.log(2 * np.pi * np.maximum(weighted_sse / n, 1e-24)) + 1) + log_det


def estimate_best_order(
    values: np.ndarray, tolerance: float = TOLERANCE
) -> dict[str, np.ndarray]:
    """Fit every order up to ``MAX_ORDER`` to the demeaned differences and select the lowest AIC.

    The AIC uses the exact likelihood of all differences, so all orders share the same sample.
    A random walk with drift is among the candidates and can always be fitted.
    """
    diffs = np.diff(values, axis=0)
    n = np.isfinite(diffs).sum(axis=0)
    drift = np.nanmean(diffs, axis=0)
    scale = np.nanstd(diffs, axis=0)
    scale[scale == 0] = 1
    # NaN padding becomes zeros, matching the fit's assumption of zero presample values.
    centred = np.nan_to_num((diffs - drift) / scale)
    best = None
    for p, q in sorted(product(range(MAX_ORDER + 1), repeat=2), key=sum):
        ar, ma, residuals = _fit_arma(centred, p, q, tolerance)
        fit = {
            "p": np.full(len(drift), p),
            "q": np.full(len(drift), q),
            "aic": _deviance(centred, n, ar, ma)
            + 2 * n * np.log(scale)
            + 2 * (p + q + 2),
            "c": drift * (1 - sum(ar)),
            "ar": np.pad(ar, [(0, MAX_ORDER - p), (0, 0)]),
            "ma": np.pad(ma, [(0, MAX_ORDER - q), (0, 0)]),
            "errors": residuals[::-1][:MAX_ORDER] * scale,
        }
        best = best or fit
        best = {
            name: np.where(fit["aic"] < best["aic"], fit[name], best[name])
            for name in fit
        }
    return {**best, "changes": diffs[::-1][:MAX_ORDER]}


def _forecast_arima(fields: Column, last_value: Column, steps: Column) -> Column:
    def dot_product(coefs: Column, values: Column) -> Column:
        terms = zip_with(coefs, values, lambda coef, value: coef * value)
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    def shift_lags(new_value: Column, lags: Column) -> Column:
        return F.slice(array_prepend(lags, new_value), 1, array_size(lags))

    def forecast_step(state: Column, _step: Column) -> Column:
        diffs = state["changes"]
        residuals = state["errors"]
        diff = (
            fields["c"]
            + dot_product(fields["ar"], diffs)
            + dot_product(fields["ma"], residuals)
        )
        return record(
            value=state["value"] + diff,
            changes=shift_lags(diff, diffs),
            errors=shift_lags(lit(0.0), residuals),
        )

    initial_state = record(
        value=last_value, changes=fields["changes"], errors=fields["errors"]
    )
    return aggregate(sequence(lit(1), steps), initial_state, forecast_step)["value"]


FIRST_ORDER_ARIMA = Model(
    estimate_first_order,
    f"{_STATE_SCHEMA}, phi double, theta double, sse double",
    _forecast_arima,
)
AUTO_ARIMA = Model(
    estimate_best_order,
    f"{_STATE_SCHEMA}, p int, q int, aic double",
    _forecast_arima,
    padded=True,
)


def arima_forecast(series: Series, through: int, until: int) -> DataFrame:
    """Fit ARIMA(1, 1, 1) per series and forecast up to ``until``."""
    return fitted_forecast(
        series, FIRST_ORDER_ARIMA, through, until, ["c", "phi", "theta", "sse"]
    )


def auto_arima_forecast(series: Series, through: int, until: int) -> DataFrame:
    """Select ``p`` and ``q`` per series by AIC and forecast up to ``until``."""
    return fitted_forecast(series, AUTO_ARIMA, through, until, ["p", "q", "aic"])
