"""January baselines, the fixed-profile validation and residual intervals equal their SQL statements."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches
from voltcast.operators import baselines as B

CASES = [
    ("last_value_forecast", B.run_last_value_forecast, B.LAST_VALUE_FORECAST_SQL, ["meter_id", "h"]),
    ("average_value_forecast", B.run_average_value_forecast, B.AVERAGE_VALUE_FORECAST_SQL,
     ["meter_id", "method", "h"]),
    ("seasonal_naive_forecast", B.run_seasonal_naive_forecast, B.SEASONAL_NAIVE_FORECAST_SQL, ["meter_id", "h"]),
    ("linear_trend_forecast", B.run_linear_trend_forecast, B.LINEAR_TREND_FORECAST_SQL,
     ["meter_id", "variant", "h"]),
    ("theta_forecast", B.run_theta_forecast, B.THETA_FORECAST_SQL, ["meter_id", "h"]),
    ("align_last_value", B.run_align_last_value, B.ALIGN_LAST_VALUE_SQL, ["meter_id", "h"]),
    ("backtest_without_retrain", B.run_backtest_without_retrain, B.BACKTEST_WITHOUT_RETRAIN_SQL,
     ["meter_id", "ts"]),
    ("residual_prediction_intervals", B.run_residual_prediction_intervals, B.RESIDUAL_PREDICTION_INTERVALS_SQL,
     ["meter_id", "h"]),
]


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_dir, name, fn, sql, key):
    assert_matches(fn(spark, odd_dir), sql, odd_dir, key)


@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_mid(spark, sf_mid, name, fn, sql, key):
    assert_matches(fn(spark, sf_mid), sql, sf_mid, key)
