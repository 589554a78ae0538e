"""Normal-equation ridge fits recover known coefficients; the regression forecasts are well formed."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from voltcast.operators import regression as R
from voltcast.operators.baselines import january_fit_frame
from voltcast.operators.prepare import read_prepared_series
from voltcast.sources.tables import HOLIDAYS, METERS, SITES


def test_ridge_recovers_exact_lines(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g, (a, b, c) in enumerate([(2.0, 3.0, -1.0), (-5.0, 0.5, 4.0)]):
        for _ in range(200):
            x1, x2 = rng.normal(size=2)
            rows.append((g, [1.0, float(x1), float(x2)], float(a + b * x1 + c * x2)))
    df = spark.createDataFrame(rows, "g int, x array<double>, y double")
    coef = {r.g: r.coef for r in R.solve_ridge(R.normal_equations(df, ["g"], 3), ["g"], l2=0.0).collect()}
    assert np.allclose(coef[0], [2.0, 3.0, -1.0]) and np.allclose(coef[1], [-5.0, 0.5, 4.0])


def test_ridge_matches_numpy_on_noisy_data(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([np.ones(300), rng.normal(size=(300, 3))])
    y = x @ np.array([1.0, -2.0, 0.5, 3.0]) + rng.normal(scale=0.3, size=300)
    df = spark.createDataFrame([(0, r.tolist(), float(v)) for r, v in zip(x, y)], "g int, x array<double>, y double")
    got = R.solve_ridge(R.normal_equations(df, ["g"], 4), ["g"], l2=0.0).first().coef
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.allclose(got, want, atol=1e-8)


@pytest.fixture(scope="module")
def prepared(spark, sf_small):
    return read_prepared_series(spark, sf_small).cache()


def test_datepart_forecast_covers_next_day(prepared):
    out = R.datepart_regression_forecast(prepared)
    jan = january_fit_frame(prepared).select("meter_id", "day_len").distinct()
    per_meter = out.groupBy("meter_id").agg(F.count(F.lit(1)).alias("c")).join(jan, "meter_id")
    assert per_meter.count() == jan.count()
    assert per_meter.filter(F.col("c") != F.col("day_len")).count() == 0


def test_sine_trend_fit_rows(prepared):
    out = R.sine_trend_fit(prepared)
    jan = january_fit_frame(prepared)
    assert out.filter(F.col("kind") == "fit").count() == jan.count()
    assert out.filter(F.isnan("yhat") | F.col("yhat").isNull()).count() == 0


def test_window_regression_one_day_per_meter(prepared):
    out = R.window_regression_forecast(prepared).cache()
    per = out.groupBy("meter_id", "anchor_ts").agg(F.count(F.lit(1)).alias("c"), F.max("h").alias("m"))
    assert per.count() == per.select("meter_id").distinct().count() > 0
    assert per.filter(F.col("c") != F.col("m")).count() == 0


def equations(x: np.ndarray, y: np.ndarray) -> tuple:
    x = np.column_stack([np.ones(len(x)), x])
    return x.T @ x, x.T @ y, float(y @ y), len(y)


def test_elastic_net_drops_what_does_not_matter():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(5000, 4)) * [1, 100, 1, 0] + [0, 50, 3, 7]
    b = R.elastic_net(*equations(x, 4 + 2 * x[:, 0] + 0.03 * x[:, 1] + rng.normal(size=5000)))
    assert b == pytest.approx([4, 2, 0.03, 0, 0], abs=0.1) and b[3] == b[4] == 0
    assert R.elastic_net(*equations(x, np.full(5000, 3.0))) == pytest.approx([3, 0, 0, 0, 0])


def test_bayesian_ridge_shrinks_noise_and_keeps_signal():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(40, 12))
    signal = R.bayesian_ridge(*equations(x, 1 + x[:, 0] * 3 + rng.normal(size=40) * 0.01))
    assert signal[:2] == pytest.approx([1, 3], abs=0.02)
    noise = rng.normal(size=40)
    plain = np.linalg.lstsq(np.column_stack([np.ones(40), x]), noise, rcond=None)[0]
    assert np.abs(R.bayesian_ridge(*equations(x, noise))[1:]).sum() < 0.5 * np.abs(plain[1:]).sum()


def test_lags_and_holidays_enter_the_regression(spark):
    """Load is much lower on holidays, in a made-up January that has five; the first of February is the sixth."""
    start, off = dt.datetime(2016, 1, 1), {0, 5, 12, 19, 26, 31}
    rows = [(m, start + dt.timedelta(hours=h), m * (12.0 + 3 * np.sin(h / 24 * 2 * np.pi) - (6 if h // 24 in off else 0)), 3600)
            for m in (1, 2, 3) for h in range(24 * 33)]
    prepared = spark.createDataFrame([(m, t, float(v), s) for m, t, v, s in rows], "meter_id long, ts timestamp, value double, step_seconds int")
    meters = spark.createDataFrame([(m, 1, "c", "main", None, start, None) for m in (1, 2, 3)], METERS)
    sites = spark.createDataFrame([(1, "s", "s", "office", "BY", "DE", None)], SITES)
    days = spark.createDataFrame([(start.date() + dt.timedelta(days=d), "DE", None, "quiet day") for d in off], HOLIDAYS)
    errors = [R.ardl_regression_forecast(prepared, meters, sites, h).where("hour(ts) between 4 and 20 and to_date(ts) = '2016-02-01'")
              .agg(F.avg(F.abs(F.col("yhat") - F.col("actual")) / F.col("actual"))).first()[0] for h in (days, days.limit(0))]
    assert errors[0] < 0.25 and errors[0] < 0.5 * errors[1]


def test_products_of_a_meter_equal_those_of_its_anchors_and_targets():
    rng, n, n_train, lags = np.random.default_rng(5), 16, 12, 2
    y, known = rng.normal(size=n), rng.normal(size=(n, 1))
    rows = pd.DataFrame({"k": range(n), "d": 4, "n_train": n_train, "step_seconds": 21600, "y": y, "known": known.tolist()})
    got = R._meter_equations(rows.sample(frac=1, random_state=1), lags).set_index("h")
    assert list(got.index) == [1, 2, 3, 4]
    for h, r in got.iterrows():
        anchors = [k for k in range(lags, n - 4) if k + h < n_train]
        x = np.array([[1, y[k], y[k - 1], known[k + h, 0]] for k in anchors])
        assert r.n == len(anchors) and np.allclose(r.xtx, (x.T @ x)[np.triu_indices(4)])
        assert np.allclose(r.xty, x.T @ y[np.array(anchors) + h])
