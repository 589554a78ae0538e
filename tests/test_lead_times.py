"""Models by lead time: every scored instant counts once, a second call fits nothing, and the first hour follows the last value."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from voltcast.plans import lead_times


def test_accuracy_by_lead_hour(spark, tmp_path, monkeypatch):
    """Two made-up meters wander slowly, so their last value says more about the next hour than yesterday does."""
    rng, start = np.random.default_rng(4), dt.datetime(2016, 1, 3)
    walks = {m: 100 * m + np.cumsum(rng.normal(0, 1, 24 * 45)) for m in (1, 2)}
    late = {3: np.full(24 * 4, 5.0)}
    rows = [(m, start + dt.timedelta(hours=h), float(v)) for m, w in walks.items() for h, v in enumerate(w)]
    rows += [(3, dt.datetime(2016, 2, 10) + dt.timedelta(hours=h), float(v)) for h, v in enumerate(late[3])]
    prepared = spark.createDataFrame(rows, "meter_id long, ts timestamp, value double")
    found = lead_times.lead_time_forecasts(prepared, str(tmp_path), {"maxIter": 2, "maxDepth": 2, "seed": 1})
    scores = {(r.meter_id, r.lead_hour): r for r in lead_times.accuracy_by_lead_hour(found).collect()}
    assert set(scores) == {(m, h) for m in (1, 2, 3) for h in range(1, 7)}
    for m, walk in walks.items():
        times = np.array([start + dt.timedelta(hours=h) for h in range(len(walk))])
        for hour in range(1, 7):
            on = np.array([t >= dt.datetime(2016, 2, 1) and t.hour % 6 == hour - 1 for t in times]).nonzero()[0]
            assert scores[m, hour].n_points == len(on)
            assert scores[m, hour].seasonal_rmse == pytest.approx(np.sqrt(np.mean((walk[on] - walk[on - 24]) ** 2)))
        assert scores[m, 1].rmse < 0.6 * scores[m, 1].seasonal_rmse
    assert scores[3, 1].n_points == 8
    monkeypatch.setattr(lead_times, "forecast", None)
    assert lead_times.lead_time_forecasts(prepared, str(tmp_path)).count() == found.count()
