"""Transform chains against hand-worked forecasts of a made-up hourly series."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np

from voltcast.plans.transform_chains import transform_chain_roundtrip

DETREND = ("Detrend", {"phi": 0.5})
CHAINS = [[], [("StandardScaler", {}), ("PositiveShift", {})], [("Detrend", {})], [("MinMaxScaler", {}), DETREND],
          [("DifferencedTransformer", {})], [("SeasonalDifference", {"lag_1": 24, "method": "Median"})],
          [("DifferencedTransformer", {}), ("RobustScaler", {}), ("DifferencedTransformer", {}), ("Detrend", {}),
           ("SeasonalDifference", {"lag_1": 7, "method": "Mean"}), ("MaxAbsScaler", {})], [("Round", {})]]


def test_forecasts_and_inverted_series(spark):
    rng = np.random.default_rng(3)
    x = 5 + 0.1 * np.arange(72) + np.sin(np.arange(72) * np.pi / 12) + rng.normal(size=72)
    start = dt.datetime(2016, 1, 5)
    series = [(m, start + dt.timedelta(hours=i), float(v), 3600) for m, own in ((1, x), (2, x[:40]), (3, np.zeros(72)))
              for i, v in enumerate(own)]
    keys = [str(i) for i in range(len(CHAINS))]
    body = json.dumps({
        "ID": {k: k for k in keys}, "Model": dict.fromkeys(keys, "GLS"), "ModelParameters": dict.fromkeys(keys, "{}"),
        "TransformationParameters": {k: json.dumps({
            "fillna": "ffill", "transformations": {str(i): name for i, (name, _) in enumerate(chain)},
            "transformation_params": {str(i): own for i, (_, own) in enumerate(chain)}}) for k, chain in zip(keys, CHAINS)},
        "Ensemble": dict.fromkeys(keys, 0)})
    prepared = spark.createDataFrame(series, "meter_id long, ts timestamp, value double, step_seconds long")
    templates = spark.createDataFrame([(10 * m, m, body) for m in (1, 2, 3)] + [(40, None, body)],
                                      "template_id long, meter_id long, body string")
    got = transform_chain_roundtrip(prepared, templates).toPandas().sort_values("h")
    assert set(got.template_id) == {10, 30} and len(got) == 2 * 7 * 24 and (got.max_error <= 1e-6 * x.max()).all()
    assert (got[got.template_id == 30].yhat == 0).all()
    yhat = {k: own.yhat.to_numpy() for k, own in got[got.template_id == 10].groupby("row_key")}
    slope, day = np.polyfit(np.arange(72), x, 1)[0], x[-24:]
    damped = np.cumsum(0.5 ** np.arange(1, 25)) - np.arange(-23, 1)
    want = {"0": day, "1": day, "2": day + 24 * slope, "3": day + slope * damped, "4": x[-1] + day - x[-25], "5": day}
    for key, values in want.items():
        np.testing.assert_allclose(yhat[key], values, atol=1e-9, err_msg=key)
    assert got.ts.min() == start + dt.timedelta(hours=72) and np.isfinite(yhat["6"]).all()
