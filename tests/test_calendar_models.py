"""Elastic net, calendar trees, covariates, low-pass filter and historic values against direct computations."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from voltcast.operators import calendar_tree, covariates, elastic_net, lowpass, models
from voltcast.operators.baselines import january_fit_frame
from voltcast.operators.prepare import read_prepared_series


@pytest.fixture(scope="module")
def prepared(spark, odd_dir):
    return read_prepared_series(spark, odd_dir).cache()


def january(prepared) -> dict[int, np.ndarray]:
    rows = january_fit_frame(prepared).toPandas().sort_values(["meter_id", "pos"])
    return {meter: group for meter, group in rows.groupby("meter_id")}


def test_coefficients_meet_the_optimality_conditions():
    """For a zero coefficient the slope lies within the penalty; otherwise the slope and the penalties cancel out."""
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(500, 6)), rng.normal(size=(500, 3))
    y[:, 0] += x[:, 1] - 0.5 * x[:, 4]
    b = elastic_net.coordinate_descent(x.T @ x / 500, x.T @ y / 500)
    slope = x.T @ (y - x @ b) / 500 - 2 * elastic_net.L2 * b
    assert (b == 0).any() and (b != 0).any()
    assert np.abs(slope[b == 0]).max() <= elastic_net.L1 + 1e-9
    assert slope[b != 0] == pytest.approx(elastic_net.L1 * np.sign(b[b != 0]), abs=1e-9)


def test_elastic_net_forecast_matches_single_samples(prepared):
    found = {(r.meter_id, r.h): r.yhat for r in elastic_net.elastic_net_forecast(prepared).collect()}
    jan = {m: g for m, g in january(prepared).items() if g["step_seconds"].iloc[0] == 3600}
    scaled = {m: (g["value"].to_numpy() - g["value"].mean()) / (g["value"].std(ddof=0) or 1) for m, g in jan.items()}
    for h in (1, 24):
        samples = [(v[e - 9:e + 1], v[e + h]) for v in scaled.values() for e in range(9, len(v) - 24)]
        x, y = np.array([s[0] for s in samples]), np.array([s[1] for s in samples])
        b = elastic_net.coordinate_descent(x.T @ x / len(x), (x.T @ y / len(x))[:, None])[:, 0]
        for m, g in jan.items():
            if len(g) >= 10:
                assert found[m, h] == pytest.approx(g["value"].mean() + g["value"].std(ddof=0) * (scaled[m][-10:] @ b), rel=1e-6, abs=1e-6)
            else:
                assert (m, h) not in found


def plain_tree(rows: np.ndarray, total: float, depth: int = 3) -> list[np.ndarray]:
    """Rows (hour, weekday, value) of each leaf, by trying all splits on single values."""
    def spread(x):
        return ((x[:, 2] - x[:, 2].mean()) ** 2).sum()

    splits = [(spread(rows) - spread(rows[rows[:, f] <= c]) - spread(rows[rows[:, f] > c]), f, c)
              for f in (0, 1) for c in np.unique(rows[:, f])[:-1]] if depth else []
    best = max((s[0] for s in splits), default=0)
    if best <= 1e-9 * total:
        return [rows]
    _, f, c = next(s for s in splits if s[0] > best - 1e-9 * total)
    return plain_tree(rows[rows[:, f] <= c], total, depth - 1) + plain_tree(rows[rows[:, f] > c], total, depth - 1)


def test_calendar_trees_match_all_splits(prepared):
    found = calendar_tree.calendar_tree_forecast(prepared).toPandas()
    trees = calendar_tree.calendar_trees(january_fit_frame(prepared)).toPandas()
    for meter, g in january(prepared).items():
        local = g["ts"].dt.tz_localize("UTC").dt.tz_convert("Europe/Berlin")
        rows = np.column_stack([local.dt.hour, local.dt.weekday, g["value"]]).astype(float)
        total = ((rows[:, 2] - rows[:, 2].mean()) ** 2).sum() if g["value"].nunique() > 1 else 0.0
        want = sorted((len(leaf), leaf[:, 2].mean()) for leaf in plain_tree(rows, total)) if total else [(len(g), rows[0, 2])]
        own = trees[trees.meter_id == meter]
        assert np.array(sorted(zip(own.leaf_rows, own.yhat))) == pytest.approx(np.array(want), abs=1e-6)
        assert (found.meter_id == meter).sum() == 86400 // g["step_seconds"].iloc[0]
    assert not found.duplicated(["meter_id", "h"]).any() and found["rule"].str.len().gt(0).all()


def test_covariates_are_those_of_earlier_rows(spark, prepared):
    meters = [r.meter_id for r in prepared.select("meter_id").distinct().orderBy("meter_id").limit(3).collect()]
    few = prepared.where(prepared.meter_id.isin(meters))
    flags = few.selectExpr("meter_id", "ts", "cast(day(ts) = 6 as int) AS is_holiday")
    known = covariates.scaled_covariates(few).join(flags, ["meter_id", "ts"]).toPandas().sort_values(["meter_id", "ts"])
    steps = dict(few.select("meter_id", "step_seconds").distinct().collect())
    found = {(r.meter_id, r.anchor_ts): r for r in covariates.covariate_feature_table(few, flags, (1, 3, 24, 6, 12, 3)).collect()}
    count = 0
    for meter, g in known.groupby("meter_id"):
        ahead, rows, times = 21600 // steps[meter], g[[*covariates.COVARIATES, "is_holiday"]].to_numpy(float), list(g["ts"])
        assert rows.min() >= 0 and rows.max() <= 1
        count += max(0, len(rows) - 23 - ahead)
        for i in range(23, len(rows) - ahead, 97):
            row = found[meter, times[i].to_pydatetime()]
            assert row.past == pytest.approx(np.concatenate([rows[i + 1 - lag] for lag in (24, 12, 6, 3, 1)]))
            assert row.future_holiday == [int(x) for x in rows[i + 1:i + 1 + ahead, -1]]
    assert count == len(found) > 0


@pytest.mark.parametrize("block", [200, 16_384])
def test_lowpass_filter_matches_direct_sums(prepared, block):
    """Small blocks cut every series many times."""
    taps = lowpass.lowpass_taps()
    found = lowpass.lowpass_filter(prepared.where("meter_id % 5 = 1"), block).toPandas().sort_values(["meter_id", "ts"])
    source = prepared.where("meter_id % 5 = 1").toPandas().sort_values(["meter_id", "ts"])
    assert len(found) == len(source)
    for meter, g in source.groupby("meter_id"):
        v, smooth = g["value"].to_numpy(), found[found.meter_id == meter]["smooth"].to_numpy()
        for i in {*range(0, len(v), 61), len(v) - 1}:
            on = [(taps[j], v[i + j - 64]) for j in range(128) if 0 <= i + j - 64 < len(v)]
            assert smooth[i] == pytest.approx(sum(w * x for w, x in on) / sum(w for w, _ in on), rel=1e-9, abs=1e-9)


def test_historic_values_match_brute_force(spark, prepared):
    rng = np.random.default_rng(2)
    known = np.unique(np.concatenate([rng.integers(0, 50, 40) / 4, [3.0000002, 3.0000004, 7.1]]))
    asked = np.concatenate([rng.uniform(-3, 15, 300), known, known + 0.125, [3.0000003, -1e9, 1e9]])
    want = [min(known, key=lambda k: (round(abs(k - y), 6), k)) for y in asked]
    assert models.nearest_values(asked, known).tolist() == want
    smooth = models.fourier_harmonic_forecast(prepared)
    found, jan = models.historic_value_forecast(smooth, prepared).toPandas(), january(prepared)
    assert len(found) == smooth.count()
    for meter, g in itertools.islice(found.groupby("meter_id"), 5):
        assert set(g["yhat"]) <= set(jan[meter]["value"].iloc[-730:])
