"""Cleaning transforms equal their SQL statements; level shifts are found on a built series."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches
from voltcast.operators import cleaning as C

CASES = [
    ("fill_missing_values", C.run_fill_missing_values, C.FILL_MISSING_VALUES_SQL, ["meter_id", "ts", "method"]),
    ("mad_anomaly_removal", C.run_mad_anomaly_removal, C.MAD_ANOMALY_REMOVAL_SQL, ["meter_id", "ts"]),
    ("power_transform", C.run_power_transform, C.POWER_TRANSFORM_SQL, ["meter_id", "ts"]),
    ("bandpass_filter", C.run_bandpass_filter, C.BANDPASS_FILTER_SQL, ["meter_id", "ts"]),
]


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_dir, name, fn, sql, key):
    assert_matches(fn(spark, odd_dir), sql, odd_dir, key)


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_mid(spark, sf_mid, name, fn, sql, key):
    assert_matches(fn(spark, sf_mid), sql, sf_mid, key)


def _series(spark, values, meter=1, step=900):
    rows = [(meter, i, float(v), step, False) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "meter_id long, k long, value double, step_seconds int, filled boolean")
    return df.select("meter_id", F.timestamp_seconds(F.lit(1451606400) + F.col("k") * step).alias("ts"),
                     "value", "step_seconds", "filled")


def test_level_shifts_found_and_removed(spark):
    # A wavy base level with a jump of +10 at row 300 and -6 at row 600.
    base = [0.3 * ((i * 37) % 7 - 3) for i in range(900)]
    values = [b + (10 if i >= 300 else 0) - (6 if i >= 600 else 0) for i, b in enumerate(base)]
    rows = sorted(C.level_shifts(_series(spark, values)).collect(), key=lambda r: r.ts)
    shifts = [i for i, r in enumerate(rows) if r.is_shift]
    assert shifts == [300, 600]
    assert abs(rows[300].jump - 10) < 0.5 and abs(rows[600].jump + 6) < 0.5
    adjusted = [r.adjusted for r in rows]
    assert max(adjusted) - min(adjusted) < 3


def test_level_shifts_add_up_no_window_for_each_row(spark):
    shifts = C.level_shifts(_series(spark, [0.0] * 200 + [9.0] * 200))
    assert "RowFrame, -" not in shifts._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.jump, r.shift, r.adjusted) for r in shifts.where("is_shift").collect()] == [(9.0, 9.0, 0.0)]
    assert shifts.where("jump is null").count() == 179


def test_bandpass_weights_sum_to_zero():
    w = C.bandpass_weights()
    assert len(w) == 2 * C.BAND_K + 1 and abs(sum(w)) < 1e-12 and w == w[::-1]


def test_power_transform_constant_meter(spark):
    out = C.power_transform(_series(spark, [3.0] * 10)).collect()
    assert all(r["lambda"] == 1.0 and abs(r.transformed - 3.0) < 1e-12 for r in out)
