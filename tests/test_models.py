"""January models equal direct per-meter NumPy computations of their definitions."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from voltcast.operators import models as MD
from voltcast.operators.baselines import january_fit_frame
from voltcast.operators.prepare import read_prepared_series


@pytest.fixture(scope="module")
def prepared(spark, sf_mid):
    return read_prepared_series(spark, sf_mid).cache()


@pytest.fixture(scope="module")
def january(prepared):
    pdf = january_fit_frame(prepared).select("meter_id", "pos", "value", "day_len").toPandas()
    return {m: (g.sort_values("pos")["value"].to_numpy(), int(g["day_len"].iloc[0]))
            for m, g in pdf.groupby("meter_id")}


def _got(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.meter_id, {})[r.h] = r
    return out


def _line(v):
    n = len(v)
    pos = np.arange(1, n + 1, dtype=float)
    if n == 1:
        return v[0], 0.0
    b = np.cov(pos, v, bias=True)[0, 1] / np.var(pos)
    return v.mean() - b * pos.mean(), b


def test_fourier_matches_definition(prepared, january):
    got = _got(MD.fourier_harmonic_forecast(prepared))
    assert set(got) == set(january)
    for m, (v, H) in january.items():
        n = len(v)
        pos = np.arange(1, n + 1)
        a, b = _line(v)
        e = v - (a + b * pos)
        cands = []
        for days in (1, 7):
            for k in (1, 2, 3, 4):
                P = days * H / k
                c = 2 / n * np.sum(e * np.cos(2 * np.pi * pos / P))
                s = 2 / n * np.sum(e * np.sin(2 * np.pi * pos / P))
                cands.append((-(c * c + s * s), P, c, s))
        kept = sorted(cands)[:2]
        for h in range(1, H + 1):
            x = n + h
            want = a + b * x + sum(c * math.cos(2 * math.pi * x / P) + s * math.sin(2 * math.pi * x / P)
                                   for _, P, c, s in kept)
            assert got[m][h].yhat == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_ets_matches_definition(prepared, january):
    got = _got(MD.ets_grid_forecast(prepared))
    for m, (v, H) in list(january.items())[:6]:
        best = None
        for a, g, phi in itertools.product(MD.ETS_ALPHAS, MD.ETS_GAMMAS, MD.ETS_PHIS):
            level, trend, sse = v[0], 0.0, 0.0
            for x in v[1:]:
                pred = level + phi * trend
                sse += (x - pred) ** 2
                new_level = a * x + (1 - a) * pred
                trend = g * (new_level - level) + (1 - g) * phi * trend
                level = new_level
            cand = (sse, a, g, phi, level, trend)
            best = cand if best is None or cand[:4] < best[:4] else best
        _, a, g, phi, level, trend = best
        assert (got[m][1].a, got[m][1].g, got[m][1].phi) == (a, g, phi)
        for h in range(1, H + 1):
            want = level + sum(phi ** j for j in range(1, h + 1)) * trend
            assert got[m][h].yhat == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_nearest_window_matches_brute_force(prepared, january):
    got = _got(MD.nearest_window_forecast(prepared))
    w, k = MD.MOTIF_WINDOW, MD.MOTIF_NEIGHBOURS
    for m, (v, H) in january.items():
        n = len(v)
        q = v[n - w:n]
        cands = sorted((math.sqrt(np.sum((v[e - w:e] - q) ** 2)), e) for e in range(w, n - H + 1))
        if not cands:
            assert m not in got
            continue
        chosen = [e for _, e in cands[:k]]
        for h in range(1, H + 1):
            want = np.mean([v[e + h - 1] for e in chosen])
            assert got[m][h].yhat == pytest.approx(want, rel=1e-6, abs=1e-6)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_nearest_window_matches_sql(spark, data_root_dir, folder):
    from tests.conftest import assert_matches
    d = f"{data_root_dir}/{folder}"
    assert_matches(MD.run_nearest_window_forecast(spark, d), MD.NEAREST_WINDOW_FORECAST_SQL, d, ["meter_id", "h"])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_fourier_matches_sql(spark, data_root_dir, folder):
    from tests.conftest import assert_matches
    d = f"{data_root_dir}/{folder}"
    assert_matches(MD.run_fourier_harmonic_forecast(spark, d), MD.FOURIER_HARMONIC_FORECAST_SQL, d,
                   ["meter_id", "h"], tol=1e-6)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_ets_matches_sql(spark, data_root_dir, folder):
    from tests.conftest import assert_matches
    d = f"{data_root_dir}/{folder}"
    assert_matches(MD.run_ets_grid_forecast(spark, d), MD.ETS_GRID_FORECAST_SQL, d, ["meter_id", "h"])
