"""Per-meter transforms equal their SQL statements, and their inverses restore the values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches
from voltcast.operators import transforms as T

CASES = [
    ("rolling_mean_filter", T.run_rolling_mean_filter, T.ROLLING_MEAN_FILTER_SQL, ["meter_id", "ts"]),
    ("positive_shift", T.run_positive_shift, T.POSITIVE_SHIFT_SQL, ["meter_id", "ts"]),
    ("theta_lines", T.run_theta_lines, T.THETA_LINES_SQL, ["meter_id", "ts"]),
    ("linear_detrend", T.run_linear_detrend, T.LINEAR_DETREND_SQL, ["meter_id", "ts"]),
    ("differencing", T.run_differencing, T.DIFFERENCING_SQL, ["meter_id", "ts"]),
    ("clip_outliers", T.run_clip_outliers, T.CLIP_OUTLIERS_SQL, ["meter_id", "ts"]),
    ("discretize_upper", T.run_discretize_upper, T.DISCRETIZE_UPPER_SQL, ["meter_id", "ts"]),
    ("mu_law_scaling", T.run_mu_law_scaling, T.MU_LAW_SCALING_SQL, ["meter_id", "ts"]),
    ("ewma_filter", T.run_ewma_filter, T.EWMA_FILTER_SQL, ["meter_id", "ts", "span"]),
    ("seasonal_difference", T.run_seasonal_difference, T.SEASONAL_DIFFERENCE_SQL, ["meter_id", "ts"]),
    ("series_scalers", T.run_series_scalers, T.SERIES_SCALERS_SQL, ["meter_id", "ts"]),
    ("quantile_transform", T.run_quantile_transform, T.QUANTILE_TRANSFORM_SQL, ["meter_id", "ts"]),
]


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_dir, name, fn, sql, key):
    assert_matches(fn(spark, odd_dir), sql, odd_dir, key)


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_mid(spark, sf_mid, name, fn, sql, key):
    assert_matches(fn(spark, sf_mid), sql, sf_mid, key)


def _series(spark, values, step=900):
    rows = [(1, i, float(v), step, False) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "meter_id long, k long, value double, step_seconds int, filled boolean")
    return df.select("meter_id", F.timestamp_seconds(F.lit(1451606400) + F.col("k") * step).alias("ts"),
                     "value", "step_seconds", "filled")


def test_mu_law_inverse_recovers_z(spark):
    out = T.mu_law_scaling(_series(spark, [1, 5, -3, 8, 0, 2.5]))
    rows = out.select("z", T.mu_law_inverse(F.col("y")).alias("back")).collect()
    assert all(abs(r.z - r.back) < 1e-9 for r in rows)


def test_quantile_inverse_on_grid(spark):
    prepared = _series(spark, [float(x * x % 17) for x in range(300)])
    probs = F.array(*[F.lit(j / 99) for j in range(100)])
    grid = prepared.agg(F.percentile("value", probs).alias("g"))
    pts = grid.select(F.posexplode("g").alias("j", "q"), "g")
    back = pts.select("q", T.quantile_inverse(F.col("j") / 99.0, F.col("g")).alias("back")).collect()
    assert all(abs(r.q - r.back) < 1e-9 for r in back)


def test_constant_series_guards(spark):
    prepared = _series(spark, [4.0] * 5)
    s = T.series_scalers(prepared).collect()
    assert all(r.robust == 0 and r.minmax == 0 and r.standard == 0 for r in s)
    d = T.discretize_upper(prepared).collect()
    assert all(r.bin == 1 and r.upper == 4.0 for r in d)
    assert all(r.z == 0 for r in T.mu_law_scaling(prepared).collect())


def test_ewma_exact_recursion(spark):
    # Long enough that the truncated history is exercised for every span.
    values = [((i * 7919) % 101) / 10.0 for i in range(400)]
    got = {(r.span, r.ts): r.ewma for r in T.ewma(_series(spark, values)).collect()}
    ts_sorted = sorted({t for _, t in got})
    for span in T.EWMA_SPANS:
        a, e = 2.0 / (span + 1), None
        for t, v in zip(ts_sorted, values):
            e = v if e is None else a * v + (1 - a) * e
            assert abs(got[(span, t)] - e) <= 1e-6 * max(1.0, abs(e))


def test_ewma_keeps_weights_of_old_values(spark):
    values = [1e15] + [1.0] * 150
    got = {r.ts: r.ewma for r in T.ewma(_series(spark, values), (10,)).collect()}
    assert got[max(got)] == pytest.approx(1 + (1e15 - 1) * (9 / 11) ** 150, rel=1e-6)
