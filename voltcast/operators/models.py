"""January-fitted forecast models: harmonics, damped-trend smoothing, nearest windows.

Every model fits on a meter's January rows (``pos`` 1..n) and forecasts the next day
(``h`` = 1..H, H rows per day). Fits are grouped aggregates or folds over one meter's
January values, which are bounded by the month and the step, so one meter never
outgrows a task however many meters there are. Targets are produced by exploding
``h`` and joined back on ``meter_id`` only.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.operators.baselines import (_JANUARY, _LINE, forecast_targets, january_fit_frame, january_line,
                                         january_summary)
from voltcast.operators.prepare import read_prepared_series
from voltcast.operators.splits import TRAIN_END

#: Harmonic divisors: candidate periods are H/k (daily) and 7H/k (weekly) rows.
HARMONIC_DIVISORS = (1, 2, 3, 4)
#: Harmonics kept per meter.
HARMONICS_KEPT = 2

#: Parameter grid of the damped-trend smoothing: level, trend and damping factors.
ETS_ALPHAS = (0.1, 0.3, 0.5, 0.7, 0.9)
ETS_GAMMAS = (0.05, 0.1, 0.2)
ETS_PHIS = (0.9, 0.95, 0.98)

#: Nearest-window forecast: window length and number of neighbours.
MOTIF_WINDOW = 12
MOTIF_NEIGHBOURS = 10


def _periods() -> list[tuple[str, int, int]]:
    """(name, days, k) of each candidate period: ``days * H / k`` rows."""
    return [(f"p{d}_{k}", d, k) for d in (1, 7) for k in HARMONIC_DIVISORS]


def fourier_harmonic_forecast(prepared: DataFrame) -> DataFrame:
    """Linear trend plus the two strongest daily/weekly harmonics of the January residuals.

    All eight candidate periods are scored in one aggregate per meter (two sums each),
    so no row is replicated per period.
    """
    jan = january_fit_frame(prepared)
    line = january_line(jan)
    resid = jan.join(line, "meter_id").withColumn("e", F.col("value") - (F.col("a") + F.col("b") * F.col("pos")))
    sums = []
    for name, days, k in _periods():
        angle = 2 * math.pi * F.col("pos") / (F.lit(days) * F.col("day_len") / k)
        sums += [F.sum(F.col("e") * F.cos(angle)).alias(f"{name}_c"), F.sum(F.col("e") * F.sin(angle)).alias(f"{name}_s")]
    g = resid.groupBy("meter_id").agg(F.first("n").alias("n_fit"), F.first("day_len").alias("H"), *sums)
    terms = F.array(*[F.struct(
        (-(F.col(f"{name}_c") ** 2 + F.col(f"{name}_s") ** 2)).alias("neg_power"),
        (F.lit(days) * F.col("H") / k).alias("period"),
        (2.0 / F.col("n_fit") * F.col(f"{name}_c")).alias("c"),
        (2.0 / F.col("n_fit") * F.col(f"{name}_s")).alias("s")) for name, days, k in _periods()])
    kept = g.select("meter_id", F.slice(F.array_sort(terms), 1, HARMONICS_KEPT).alias("kept"))
    t = forecast_targets(january_summary(jan)).join(line, "meter_id").join(kept, "meter_id")
    x = F.col("n") + F.col("h")
    wave = F.aggregate("kept", F.lit(0.0), lambda acc, p: acc + p["c"] * F.cos(2 * math.pi * x / p["period"])
                       + p["s"] * F.sin(2 * math.pi * x / p["period"]))
    return t.select("meter_id", "ts", F.col("h").cast("int"), (F.col("a") + F.col("b") * x + wave).alias("yhat"))


def run_fourier_harmonic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fourier_harmonic_forecast(read_prepared_series(spark, data_dir, until=TRAIN_END))


def nearest_values(smooth: np.ndarray, known: np.ndarray) -> np.ndarray:
    """For each number the closest of the sorted ``known`` ones; distances equal to 6 decimals count as ties, and the smaller wins."""
    at = np.searchsorted(known, smooth)
    below, above = known[np.maximum(at - 1, 0)], known[np.minimum(at, len(known) - 1)]
    distance = np.round(np.minimum(np.abs(smooth - below), np.abs(above - smooth)), 6)
    found = np.searchsorted(known, smooth - distance - 1e-6)
    while (far := np.round(np.abs(known[found] - smooth), 6) > distance).any():
        found = found + far
    return known[found]


def historic_value_forecast(smooth: DataFrame, prepared: DataFrame, rows: int = 730) -> DataFrame:
    """Smooth forecasts moved to the closest of the meter's last ``rows`` January values.

    ``smooth`` has meter_id, h, ts and yhat; the result has yhat as smooth_yhat, and the chosen value as yhat. Values
    are sorted once for a meter and looked up by bisection.
    """
    known = (january_fit_frame(prepared).where(F.col("pos") > F.col("n") - rows)
             .groupBy("meter_id").agg(F.array_sort(F.collect_set("value")).alias("known")))
    asked = smooth.groupBy("meter_id").agg(F.collect_list(F.struct("h", "ts", "yhat")).alias("rows")).join(known, "meter_id")

    def looked_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"meter_id": batch["meter_id"], "found": [
                nearest_values(np.asarray(y, dtype=float), np.asarray(k, dtype=float)) for y, k in zip(batch["smooth"], batch["known"])]})

    found = asked.select("meter_id", F.col("rows.yhat").alias("smooth"), "known").mapInPandas(looked_up, "meter_id long, found array<double>")
    return (asked.join(found, "meter_id").select("meter_id", F.explode(F.arrays_zip("rows", "found")).alias("r"))
            .select("meter_id", "r.rows.h", "r.rows.ts", F.col("r.rows.yhat").alias("smooth_yhat"), F.col("r.found").alias("yhat")))


def run_historic_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = read_prepared_series(spark, data_dir, until=TRAIN_END)
    return historic_value_forecast(fourier_harmonic_forecast(prepared), prepared)


def january_values(jan: DataFrame) -> DataFrame:
    """One row per meter with its January values in time order (``vals``)."""
    return jan.groupBy("meter_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "value"))), lambda r: r["value"]).alias("vals"))


def damped_trend_fold(values: Column, a: float, g: float, phi: float) -> Column:
    """Additive damped-trend smoothing over an ordered array: struct ``sse, a, g, phi, l, b``.

    ``sse`` sums the squared one-step errors from the second value on; the field order
    makes ``array_min`` pick the smallest error, then the smaller a, g and phi.
    """
    la, lg, lp = F.lit(a), F.lit(g), F.lit(phi)
    start = F.struct(values[0].alias("l"), F.lit(0.0).alias("b"), F.lit(0.0).alias("sse"))

    def step(acc, x):
        pred = acc["l"] + lp * acc["b"]
        level = la * x + (1 - la) * pred
        trend = lg * (level - acc["l"]) + (1 - lg) * lp * acc["b"]
        return F.struct(level.alias("l"), trend.alias("b"), (acc["sse"] + (x - pred) * (x - pred)).alias("sse"))

    fit = F.aggregate(F.slice(values, 2, F.size(values)), start, step)
    return F.struct(fit["sse"].alias("sse"), la.alias("a"), lg.alias("g"), lp.alias("phi"),
                    fit["l"].alias("l"), fit["b"].alias("b"))


def ets_grid_forecast(prepared: DataFrame) -> DataFrame:
    """Damped-trend smoothing per meter with (a, g, phi) chosen from the grid by one-step error."""
    jan = january_fit_frame(prepared)
    grid = itertools.product(ETS_ALPHAS, ETS_GAMMAS, ETS_PHIS)
    fits = F.array(*[damped_trend_fold(F.col("vals"), a, g, p) for a, g, p in grid])
    best = january_values(jan).select("meter_id", F.array_min(fits).alias("best"))
    t = forecast_targets(january_summary(jan)).join(best, "meter_id")
    phi = F.col("best.phi")
    damp = phi * (1 - F.pow(phi, F.col("h"))) / (1 - phi)
    return t.select("meter_id", "ts", F.col("h").cast("int"),
                    (F.col("best.l") + damp * F.col("best.b")).alias("yhat"),
                    F.col("best.a").alias("a"), F.col("best.g").alias("g"), phi.alias("phi"))


def run_ets_grid_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return ets_grid_forecast(read_prepared_series(spark, data_dir, until=TRAIN_END))


def candidate_windows(jan: DataFrame, window: int = MOTIF_WINDOW) -> DataFrame:
    """January windows with a day after them, beside the meter's last one: ``meter_id, e, n, day_len, win, q``."""
    frame = Window.partitionBy("meter_id").orderBy("pos").rowsBetween(-(window - 1), 0)
    wins = (jan.withColumn("win", F.collect_list("value").over(frame))
            .select("meter_id", F.col("pos").alias("e"), "n", "day_len", "win"))
    query = wins.filter(F.col("e") == F.col("n")).select("meter_id", F.col("win").alias("q"))
    return (wins.filter((F.col("e") >= window) & (F.col("e") <= F.col("n") - F.col("day_len"))
                        & (F.size("win") == window))
            .join(query, "meter_id"))


def nearest_window_forecast(prepared: DataFrame, window: int = MOTIF_WINDOW,
                            neighbours: int = MOTIF_NEIGHBOURS) -> DataFrame:
    """Mean continuation of the ``neighbours`` January windows closest (Euclidean) to the last one.

    Each row carries its trailing window from a bounded row frame; the query window of
    a meter meets its candidates in an equi-join on ``meter_id``; the nearest are kept
    by a per-meter top-k (ties: earlier end) and their continuations are found by an
    equi-join on (meter_id, pos).
    """
    jan = january_fit_frame(prepared)
    cands = candidate_windows(jan, window)
    sq = F.aggregate(F.zip_with("win", "q", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, d: acc + d)
    ranked = cands.withColumn("dist", F.sqrt(sq))
    top = Window.partitionBy("meter_id").orderBy("dist", "e")
    chosen = (ranked.withColumn("r", F.row_number().over(top)).filter(F.col("r") <= neighbours)
              .select("meter_id", "e", F.explode(F.sequence(F.lit(1), F.col("day_len"))).alias("h")))
    cont = jan.select("meter_id", F.col("pos").alias("src"), F.col("value").alias("next_value"))
    mean_cont = (chosen.join(cont, (chosen.meter_id == cont.meter_id) & (cont.src == chosen.e + chosen.h))
                 .groupBy(chosen.meter_id, "h").agg(F.avg("next_value").alias("yhat")))
    t = forecast_targets(january_summary(jan))
    return t.join(mean_cont, ["meter_id", "h"]).select("meter_id", "ts", F.col("h").cast("int"), "yhat")


def run_nearest_window_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_window_forecast(read_prepared_series(spark, data_dir, until=TRAIN_END))


def window_distances() -> dict[str, Column]:
    """Distances between the arrays ``win`` and ``q``."""
    def total(term) -> Column:
        return F.aggregate(F.zip_with("win", "q", term), F.lit(0.0), lambda acc, d: acc + d)

    def relative(x, y):
        size = F.abs(x) + F.abs(y)
        return F.when(size == 0, 0.0).otherwise(F.abs(x - y) / size)

    return {"cityblock": total(lambda x, y: F.abs(x - y)),
            "chebyshev": F.array_max(F.zip_with("win", "q", lambda x, y: F.abs(x - y))),
            "canberra": total(relative)}


def motif_distance_variants(prepared: DataFrame, window: int = MOTIF_WINDOW,
                            neighbours: int = MOTIF_NEIGHBOURS) -> DataFrame:
    """Median and rank-weighted mean continuation of the nearest January windows under three distances.

    Distances are compared after rounding to 9 decimals, and equal ones by the earlier end. Of m
    windows the nearest weighs m and the farthest 1.
    """
    jan = january_fit_frame(prepared)
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("distance"), F.round(d, 9).alias("dist"))
                               for name, d in window_distances().items()]))
    group = Window.partitionBy("meter_id", "distance")
    chosen = (candidate_windows(jan, window).select("meter_id", "e", "day_len", each.alias("x"))
              .select("meter_id", "e", "day_len", "x.distance", "x.dist")
              .withColumn("r", F.row_number().over(group.orderBy("dist", "e"))).filter(F.col("r") <= neighbours)
              .withColumn("weight", F.count(F.lit(1)).over(group) - F.col("r") + 1)
              .select("meter_id", "distance", "e", "weight", F.explode(F.sequence(F.lit(1), F.col("day_len"))).alias("h"))
              .withColumn("src", F.col("e") + F.col("h")))
    later = jan.select("meter_id", F.col("pos").alias("src"), "value")
    mixed = chosen.join(later, ["meter_id", "src"]).groupBy("meter_id", "distance", "h").agg(
        F.percentile("value", 0.5).alias("yhat_median"),
        (F.sum(F.col("weight") * F.col("value")) / F.sum("weight")).alias("yhat_weighted"))
    return (forecast_targets(january_summary(jan)).join(mixed, ["meter_id", "h"])
            .select("meter_id", "distance", "ts", F.col("h").cast("int"), "yhat_median", "yhat_weighted"))


def run_motif_distance_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return motif_distance_variants(read_prepared_series(spark, data_dir, until=TRAIN_END))


# DuckDB statement of the nearest-window forecast over the prepared series.
NEAREST_WINDOW_FORECAST_SQL = _JANUARY + r""",
wins AS (
  SELECT meter_id, pos AS e, n, day_len,
         list(value) OVER (PARTITION BY meter_id ORDER BY pos ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS win
  FROM jan
),
query AS (SELECT meter_id, win AS q FROM wins WHERE e = n),
cands AS (
  SELECT w.meter_id, w.e, w.day_len,
         sqrt(list_sum(list_transform(list_zip(w.win, q.q), lambda x: (x[1] - x[2]) * (x[1] - x[2])))) AS dist
  FROM wins w JOIN query q USING (meter_id)
  WHERE w.e >= 12 AND w.e <= w.n - w.day_len AND len(w.win) = 12
),
chosen AS (
  SELECT * FROM cands QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY dist, e) <= 10
),
cont AS (
  SELECT c.meter_id, h.h, avg(j.value) AS yhat
  FROM chosen c, LATERAL (SELECT unnest(range(1, c.day_len + 1)) AS h) h
  JOIN jan j ON j.meter_id = c.meter_id AND j.pos = c.e + h.h
  GROUP BY c.meter_id, h.h
)
SELECT t.meter_id, t.ts, t.h, c.yhat FROM targets t JOIN cont c ON c.meter_id = t.meter_id AND c.h = t.h
"""

# DuckDB statement of the nearest windows under other distances.
MOTIF_DISTANCE_VARIANTS_SQL = _JANUARY + r""",
pairs AS (
  SELECT a.meter_id, a.pos + 12 - i.i AS e, any_value(a.day_len) AS day_len,
         round(sum(abs(a.value - b.value)), 9) AS cityblock, round(max(abs(a.value - b.value)), 9) AS chebyshev,
         round(sum(CASE WHEN abs(a.value) + abs(b.value) = 0 THEN 0
                        ELSE abs(a.value - b.value) / (abs(a.value) + abs(b.value)) END), 9) AS canberra
  FROM range(1, 13) i(i) JOIN jan b ON true JOIN jan a ON a.meter_id = b.meter_id
  WHERE b.pos = b.n - 12 + i.i AND a.pos + 12 - i.i BETWEEN 12 AND a.n - a.day_len
  GROUP BY a.meter_id, a.pos + 12 - i.i HAVING count(*) = 12
),
chosen AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id, distance ORDER BY dist, e) AS r
  FROM (UNPIVOT pairs ON cityblock, chebyshev, canberra INTO NAME distance VALUE dist)
  QUALIFY r <= 10
),
sized AS (SELECT *, count(*) OVER (PARTITION BY meter_id, distance) - r + 1 AS w FROM chosen)
SELECT t.meter_id, c.distance, t.ts, t.h, median(j.value) AS yhat_median, sum(c.w * j.value) / sum(c.w) AS yhat_weighted
FROM targets t JOIN sized c ON c.meter_id = t.meter_id JOIN jan j ON j.meter_id = t.meter_id AND j.pos = c.e + t.h
GROUP BY t.meter_id, c.distance, t.ts, t.h
"""

# DuckDB statement of the harmonic forecast: line, residual sums per candidate period, two strongest kept.
FOURIER_HARMONIC_FORECAST_SQL = _JANUARY + _LINE + r""",
res AS (
  SELECT j.meter_id, j.pos, j.n, j.day_len, j.value - (l.mv - l.b * l.mp + l.b * j.pos) AS e
  FROM jan j JOIN line l USING (meter_id)
),
periods AS (SELECT * FROM (VALUES (1, 1), (1, 2), (1, 3), (1, 4), (7, 1), (7, 2), (7, 3), (7, 4)) p(days, k)),
coef AS (
  SELECT r.meter_id, p.days * any_value(r.day_len) / p.k AS period,
         2.0 / any_value(r.n) * sum(r.e * cos(2 * pi() * r.pos / (p.days * r.day_len / p.k))) AS c,
         2.0 / any_value(r.n) * sum(r.e * sin(2 * pi() * r.pos / (p.days * r.day_len / p.k))) AS s
  FROM res r, periods p GROUP BY r.meter_id, p.days, p.k
),
kept AS (
  SELECT * FROM coef QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY c * c + s * s DESC, period) <= 2
)
SELECT t.meter_id, t.ts, t.h,
       any_value(l.mv - l.b * l.mp + l.b * (t.n + t.h))
       + sum(k.c * cos(2 * pi() * (t.n + t.h) / k.period) + k.s * sin(2 * pi() * (t.n + t.h) / k.period)) AS yhat
FROM targets t JOIN line l USING (meter_id) JOIN kept k USING (meter_id)
GROUP BY t.meter_id, t.ts, t.h
"""

# DuckDB statement of the damped-trend grid forecast, as a recursion over January positions.
ETS_GRID_FORECAST_SQL = "WITH RECURSIVE " + _JANUARY[len("WITH "):] + r""",
grid AS (
  SELECT a.a, g.g, p.phi
  FROM (VALUES (0.1), (0.3), (0.5), (0.7), (0.9)) a(a), (VALUES (0.05), (0.1), (0.2)) g(g),
       (VALUES (0.9), (0.95), (0.98)) p(phi)
),
fold AS (
  SELECT j.meter_id, gr.a, gr.g, gr.phi, j.pos, j.value AS l, CAST(0 AS DOUBLE) AS b, CAST(0 AS DOUBLE) AS sse
  FROM jan j, grid gr WHERE j.pos = 1
  UNION ALL
  SELECT f.meter_id, f.a, f.g, f.phi, j.pos,
         f.a * j.value + (1 - f.a) * (f.l + f.phi * f.b),
         f.g * ((f.a * j.value + (1 - f.a) * (f.l + f.phi * f.b)) - f.l) + (1 - f.g) * f.phi * f.b,
         f.sse + (j.value - f.l - f.phi * f.b) ^ 2
  FROM fold f JOIN jan j ON j.meter_id = f.meter_id AND j.pos = f.pos + 1
),
best AS (
  SELECT f.meter_id, f.a, f.g, f.phi, f.l, f.b
  FROM fold f JOIN summ s ON s.meter_id = f.meter_id AND f.pos = s.n
  QUALIFY row_number() OVER (PARTITION BY f.meter_id ORDER BY f.sse, f.a, f.g, f.phi) = 1
)
SELECT t.meter_id, t.ts, t.h, b.l + b.phi * (1 - b.phi ^ t.h) / (1 - b.phi) * b.b AS yhat,
       CAST(b.a AS DOUBLE) AS a, CAST(b.g AS DOUBLE) AS g, CAST(b.phi AS DOUBLE) AS phi
FROM targets t JOIN best b USING (meter_id)
"""
