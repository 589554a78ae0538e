"""The tuned day weighting of a request equals a direct computation."""

from __future__ import annotations

import math

import numpy as np

from voltcast.operators import request_models as RM

def _tuned_by_hand(times, values, horizon, objective):
    """Direct computation of the tuned day-weighted forecast for one request."""
    day = 86400
    known = {t: v for t, v in zip(times, values) if v is not None}
    first, last = min(times), max(times)
    cut = last - max(day, (last - first) * RM.VALIDATION_SHARE)

    def predict(t, a):
        back = {j: known[t - j * day] for j in range(1, RM.TUNED_DAYS + 1) if t - j * day in known}
        w = {j: a * (1 - a) ** (j - 1) for j in back}
        den = sum(w.values())
        return sum(back[j] * w[j] for j in back) / den if den > 0 else None

    best = None
    for a in RM.TUNED_ALPHAS:
        pairs = [(v, predict(t, a)) for t, v in known.items() if t > cut]
        pairs = [(v, p) for v, p in pairs if p is not None]
        if not pairs:
            continue
        rmse = math.sqrt(sum((v - p) ** 2 for v, p in pairs) / len(pairs))
        mape = 100 * sum(abs(v - p) / max(abs(v), 1e-6) for v, p in pairs) / len(pairs)
        score = {"rmse": rmse, "mape": mape}[objective]
        best = (score, a) if best is None or (score, a) < best else best
    step = 3600
    targets = [last + k * step for k in range(1, horizon + 1)]
    return best, [predict(t, best[1]) for t in targets], targets


def test_tuned_forecast_matches_direct_computation(spark):
    rng = np.random.default_rng(5)
    times = [1_451_606_400 + i * 3600 for i in range(24 * 5)]
    values = [float(10 + 3 * math.sin(2 * math.pi * i / 24) + rng.normal()) for i in range(len(times))]
    values[30] = None
    # Made-up request: five days of hourly history, asking for 30 steps tuned by MAPE.
    df = spark.createDataFrame(
        [(1, 7, "x", 30, values, times, None, True, " MAPE ")],
        "request_id long, meter_id long, col_name string, horizon int, load array<double>, unixtime array<bigint>, "
        "model_params string, enable_hpo boolean, tuning_objective string")
    got = RM.request_tuned_forecast(df).first()
    (score, alpha), fc, targets = _tuned_by_hand(times, values, 30, "mape")
    assert got.tuned and got.objective == "mape" and got.alpha == alpha
    assert math.isclose(got.score, score, rel_tol=1e-9)
    assert got.fc_unixtime == targets
    assert all((a is None and b is None) or math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got.fc_values, fc))


def test_tuned_forecast_needs_no_join(spark):
    """Requests are answered where they lie, so none of their histories is collected or shuffled; one without a step has no forecast."""
    rows = [(1, "a_pred", 2, [5.0, 6.0], [0, 86400], None, False, "RMSE"), (2, "b", 3, [5.0], [0], '{"alpha": 0.5}', None, None),
            (3, "c", 1, [5.0, None], [0, 3600], None, False, "nrmse")]
    df = spark.createDataFrame(rows, "request_id long, col_name string, horizon int, load array<double>, unixtime array<bigint>, "
                                     "model_params string, enable_hpo boolean, tuning_objective string")
    found = RM.request_tuned_forecast(df)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    got = {r.request_id: (r.fc_col, r.fc_values, r.fc_unixtime, r.alpha, r.tuned) for r in found.collect()}
    assert got == {1: ("a_pred", [6.0, 6.0], [172800, 259200], 1.0, False), 2: ("b_pred", [], [], 0.5, False),
                   3: ("c_pred", [None], [7200], 1.0, False)}
