"""Linear forecast models fitted by normal equations: date parts, windows, lags with calendar, sine trends.

A linear fit needs only sums of products. Spark computes them for every group (a meter, or a step ahead
pooled over meters) in one hash aggregate that combines on the map side; the small systems (a dozen unknowns) are
then solved with NumPy, many in one batch. The pooled lag regressions add up their products meter by meter with
NumPy, as they have a system for each step ahead. Prediction is a dot product of the coefficient array with the
feature array, JVM-side. No driver loop runs over meters or steps.

Features are arrays whose first element is the constant 1 (not penalised).
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltcast.functions.calendar import local_hour, local_weekday
from voltcast.operators.baselines import forecast_targets, january_fit_frame, january_summary
from voltcast.operators.elastic_net import coordinate_descent
from voltcast.operators.holidays import flag_holidays, meter_regions
from voltcast.operators.lags import DAY
from voltcast.operators.prepare import read_prepared_series
from voltcast.operators.splits import TRAIN_END, TRAIN_START, in_range
from voltcast.sources.tables import read_table

#: Ridge penalty (on standardised problems of scaled values).
RIDGE_L2 = 1e-3
#: Penalty of the elastic net, for features and labels with deviation 1.
NET_PENALTY = 0.01
#: Window of preceding rows used by the window regression, and lags of the lag regression.
WINDOW_ROWS = 10
ARDL_LAGS = 4
#: Changepoints of the sine-trend fit, as shares of the fitted span.
CHANGEPOINT_SHARES = (0.2, 0.4, 0.6, 0.8)


def normal_equations(rows: DataFrame, keys: list[str], n_features: int, x: str = "x", y: str = "y") -> DataFrame:
    """Per group: ``xtx`` (upper triangle, row-major), ``xty``, ``yty`` and ``n`` from feature arrays."""
    xs = [F.col(x)[i] for i in range(n_features)]
    tri = [F.sum(xs[i] * xs[j]) for i in range(n_features) for j in range(i, n_features)]
    return (rows.filter(F.col(y).isNotNull())
            .groupBy(*keys).agg(F.array(*tri).alias("xtx"), F.array(*[F.sum(v * F.col(y)) for v in xs]).alias("xty"),
                                F.sum(F.col(y) * F.col(y)).alias("yty"), F.count(F.lit(1)).alias("n")))


def ridge(xtx: np.ndarray, xty: np.ndarray, yty: float, n: int, l2: float = RIDGE_L2) -> np.ndarray:
    """Least squares with a fixed penalty on squared coefficients."""
    penalty = np.eye(len(xty)) * l2 * max(float(np.trace(xtx)) / len(xty), 1e-12)
    penalty[0, 0] = 0.0
    return np.linalg.lstsq(xtx + penalty, xty, rcond=None)[0]


def _standardised(solve: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> Callable[..., np.ndarray]:
    """A solver of the original system from one for features and labels with mean 0 and deviation 1."""
    def solved(xtx: np.ndarray, xty: np.ndarray, yty: float, n: int) -> np.ndarray:
        means, level = xtx[0, 1:] / n, xty[0] / n
        spread = np.sqrt(np.maximum(np.diag(xtx)[1:] / n - means**2, 0))
        height = math.sqrt(max(yty / n - level**2, 0))
        scale = np.where(spread > 1e-9 * (1 + np.abs(means)), spread, np.inf)
        if height <= 1e-9 * (1 + abs(level)):
            return np.concatenate([[level], np.zeros(len(means))])
        b = solve((xtx[1:, 1:] / n - np.outer(means, means)) / np.outer(scale, scale), (xty[1:] / n - means * level) / (scale * height), n)
        b = b * height / scale
        return np.concatenate([[level - means @ b], b])
    return solved


@_standardised
def elastic_net(correlations: np.ndarray, with_label: np.ndarray, n: int) -> np.ndarray:
    """Small penalties on absolute and squared coefficients in equal parts; weak features drop out."""
    return coordinate_descent(correlations, with_label[:, None], NET_PENALTY / 2, NET_PENALTY / 4)[:, 0]


@_standardised
def bayesian_ridge(correlations: np.ndarray, with_label: np.ndarray, n: int) -> np.ndarray:
    """Ridge whose penalty follows from the data: the one under which they are most likely."""
    sizes, axes = np.linalg.eigh(correlations)
    sizes, along = np.maximum(sizes, 0) * n, axes.T @ with_label * n
    penalty, noise = 1.0, 1.0
    for _ in range(300):
        b = along / (sizes + penalty * noise)
        known = (sizes / (sizes + penalty * noise)).sum()
        left = max(n - 2 * along @ b + (sizes * b) @ b, 1e-9 * n)
        before, (penalty, noise) = (penalty, noise), (known / max(b @ b, 1e-12), left / max(n - known, 1.0))
        if np.allclose(before, (penalty, noise), rtol=1e-6):
            break
    return axes @ (along / (sizes + penalty * noise))


def solve(equations: DataFrame, keys: list[str], solver: Callable[..., np.ndarray]) -> DataFrame:
    """Coefficients per group (``coef`` array) from its normal equations."""
    schema = T.StructType([f for f in equations.schema.fields if f.name in keys] + [T.StructField("coef", T.ArrayType(T.DoubleType()))])

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for r in batch.itertuples(index=False):
                whole = np.zeros((len(r.xty), len(r.xty)))
                whole[np.triu_indices(len(r.xty))] = r.xtx
                found.append(solver(whole + np.triu(whole, 1).T, np.asarray(r.xty, dtype=float), r.yty, r.n))
            yield batch[[f.name for f in schema.fields[:-1]]].assign(coef=found)

    return equations.mapInPandas(solved, schema)


def solve_ridge(equations: DataFrame, keys: list[str], l2: float = RIDGE_L2) -> DataFrame:
    """Ridge coefficients per group; the intercept is not penalised."""
    return solve(equations, keys, partial(ridge, l2=l2))


def dot(coef: Column, x: Column) -> Column:
    return F.aggregate(F.zip_with(coef, x, lambda c, v: c * v), F.lit(0.0), lambda acc, v: acc + v)


def cyclic_parts(ts: Column) -> list[Column]:
    """Daily (two harmonics) and weekly cyclic encodings of the Berlin local time, plus a weekend flag."""
    hour = local_hour(ts) + F.minute(ts) / 60.0
    wd = local_weekday(ts)
    parts = []
    for k in (1, 2):
        parts += [F.sin(2 * math.pi * k * hour / 24), F.cos(2 * math.pi * k * hour / 24)]
    parts += [F.sin(2 * math.pi * wd / 7), F.cos(2 * math.pi * wd / 7), (wd >= 5).cast("double")]
    return parts


# --- date parts, per meter ---------------------------------------------------------------

def datepart_regression_forecast(prepared: DataFrame) -> DataFrame:
    """Per-meter elastic net of load on date parts, fitted on January, forecasting the next day."""
    jan = january_fit_frame(prepared)
    x = F.array(F.lit(1.0), *cyclic_parts(F.col("ts")))
    p = 1 + len(cyclic_parts(F.col("ts")))
    coef = solve(normal_equations(jan.select("meter_id", x.alias("x"), F.col("value").alias("y")), ["meter_id"], p), ["meter_id"], elastic_net)
    t = forecast_targets(january_summary(jan)).join(coef, "meter_id")
    return t.select("meter_id", "ts", F.col("h").cast("int"),
                    dot(F.col("coef"), F.array(F.lit(1.0), *cyclic_parts(F.col("ts")))).alias("yhat"))


def run_datepart_regression_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return datepart_regression_forecast(read_prepared_series(spark, data_dir, until=TRAIN_END))


# --- pooled lag regressions ----------------------------------------------------------------

def _pooled_rows(prepared: DataFrame) -> DataFrame:
    """January and the day after, with each row's place ``k`` in the meter's ``n`` rows, of which ``n_train`` are January's.

    ``y`` is the value in parts of ``scale``, the meter's mean level in January; ``d`` counts the rows of a day.
    """
    whole, january = Window.partitionBy("meter_id"), F.col("ts") < F.lit(TRAIN_END)
    mean = F.abs(F.avg(F.when(january, F.col("value"))).over(whole))
    return (prepared.filter(in_range("ts", TRAIN_START, TRAIN_END + dt.timedelta(days=1)))
            .select("meter_id", "ts", "value", "step_seconds", F.floor(F.lit(DAY) / F.col("step_seconds")).cast("int").alias("d"),
                    (F.row_number().over(whole.orderBy("ts")) - 1).alias("k"), F.count(F.lit(1)).over(whole).alias("n"),
                    F.count_if(january).over(whole).alias("n_train"), F.when(mean > 0, mean).otherwise(1.0).alias("scale"))
            .filter(F.col("n_train") > 0).withColumn("y", F.col("value") / F.col("scale")))


def _meter_equations(rows: pd.DataFrame, n_lags: int) -> pd.DataFrame:
    """One meter's sums of products for each step ahead, over all anchors whose target lies in January."""
    rows = rows.sort_values("k")
    n, d, n_train, y = len(rows), int(rows["d"].iloc[0]), int(rows["n_train"].iloc[0]), rows["y"].to_numpy()
    known = np.array(rows["known"].tolist(), dtype=float).reshape(n, -1)
    found, anchors = [], max(0, n - d - n_lags)
    x = np.ones((anchors, 1 + n_lags + known.shape[1]))
    for lag in range(n_lags):
        x[:, 1 + lag] = y[n_lags - lag:][:anchors]
    for h in range(1, d + 1):
        used = min(anchors, n_train - h - n_lags)
        if used <= 0:
            break
        x[:used, 1 + n_lags:] = known[n_lags + h:][:used]
        own, label = x[:used], y[n_lags + h:][:used]
        found.append((rows["step_seconds"].iloc[0], h, (own.T @ own)[np.triu_indices(x.shape[1])], own.T @ label, label @ label, used))
    return pd.DataFrame(found, columns=["step_seconds", "h", "xtx", "xty", "yty", "n"])


def _fit_and_forecast(rows: DataFrame, n_lags: int, n_known: int, solver: Callable[..., np.ndarray] = ridge) -> DataFrame:
    """Fit one model per (step, h) on anchors with January targets; forecast from each meter's
    last January anchor.

    Features are the ``n_lags`` values up to the anchor and ``known``, what is known of the target's instant. Sums
    of products are made meter by meter, so no row per anchor and step ahead is ever written or shuffled.
    """
    keys, p = ["step_seconds", "h"], 1 + n_lags + n_known
    sums = rows.select("meter_id", "step_seconds", "k", "d", "n_train", "y", "known").groupBy("meter_id").applyInPandas(
        lambda own: _meter_equations(own, n_lags), "step_seconds int, h int, xtx array<double>, xty array<double>, yty double, n long")
    added = {c: F.array(*[F.sum(F.col(c)[i]) for i in range(size)]).alias(c) for c, size in (("xtx", p * (p + 1) // 2), ("xty", p))}
    coef = solve(sums.groupBy(*keys).agg(*added.values(), F.sum("yty").alias("yty"), F.sum("n").alias("n")), keys, solver)
    anchor = F.least(F.col("n_train"), F.col("n") - F.col("d")) - 1
    ahead = F.col("h")
    near = (rows.filter(anchor >= n_lags).withColumn("h", (F.col("k") - anchor).cast("int"))
            .filter(ahead.between(1 - n_lags, F.col("d"))))
    origin = near.groupBy("meter_id", "step_seconds", "scale").agg(
        F.max(F.when(ahead == 0, F.col("ts"))).alias("anchor_ts"),
        F.array_sort(F.collect_list(F.when(ahead <= 0, F.struct((-ahead).alias("lag"), "y")))).alias("lags"),
        F.collect_list(F.when(ahead > 0, F.struct("h", "ts", "value", "known"))).alias("targets"))
    x = F.concat(F.array(F.lit(1.0)), F.col("lags.y"), F.col("known"))
    return origin.select("*", F.inline("targets")).join(coef, keys).select(
        "meter_id", "anchor_ts", "h", "ts", (dot(F.col("coef"), x) * F.col("scale")).alias("yhat"), F.col("value").alias("actual"))


def window_regression_forecast(prepared: DataFrame, window: int = WINDOW_ROWS) -> DataFrame:
    """Pooled Bayesian ridge on the preceding ``window`` values, one model per step ahead (and step size)."""
    rows = _pooled_rows(prepared).withColumn("known", F.array().cast("array<double>"))
    return _fit_and_forecast(rows, window, 0, bayesian_ridge)


def run_window_regression_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_regression_forecast(read_prepared_series(spark, data_dir, until=TRAIN_END + dt.timedelta(days=1)))


def ardl_regression_forecast(prepared: DataFrame, meters: DataFrame, sites: DataFrame, holidays: DataFrame,
                             n_lags: int = ARDL_LAGS) -> DataFrame:
    """Pooled autoregression on recent lags plus target calendar and holiday regressors, one day ahead."""
    rows = _pooled_rows(prepared).withColumn("local_date", F.to_date(F.from_utc_timestamp(F.col("ts"), "Europe/Berlin")))
    rows = flag_holidays(rows.join(meter_regions(meters, sites), "meter_id", "left"), "local_date", holidays)
    known = [*cyclic_parts(F.col("ts")), F.col("is_holiday").cast("double")]
    return _fit_and_forecast(rows.withColumn("known", F.array(*known)), n_lags, len(known))


def run_ardl_regression_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return ardl_regression_forecast(read_prepared_series(spark, data_dir, until=TRAIN_END + dt.timedelta(days=1)), read_table(spark, data_dir, "meters"),
                                    read_table(spark, data_dir, "sites"), read_table(spark, data_dir, "holidays"))


# --- sine terms plus changepoint trend, per meter ----------------------------------------------

def _sine_trend_features(pos: Column, n: Column, day_len: Column) -> Column:
    hinges = [F.greatest(pos - F.round(n * s), F.lit(0.0)) / n for s in CHANGEPOINT_SHARES]
    waves = []
    for period in (day_len, day_len * 7):
        for k in (1, 2):
            waves += [F.sin(2 * math.pi * k * pos / period), F.cos(2 * math.pi * k * pos / period)]
    return F.array(F.lit(1.0), pos / n, *hinges, *waves)


def sine_trend_fit(prepared: DataFrame) -> DataFrame:
    """Per meter: fitted January values and the next day's extrapolation of a sine-plus-hinge-trend fit.

    Rows: ``meter_id, ts, pos, kind`` (``fit`` or ``forecast``), ``yhat`` and ``actual`` (fit rows).
    """
    jan = january_fit_frame(prepared)
    p = 2 + len(CHANGEPOINT_SHARES) + 8
    feats = _sine_trend_features(F.col("pos").cast("double"), F.col("n").cast("double"), F.col("day_len"))
    coef = solve_ridge(normal_equations(jan.select("meter_id", feats.alias("x"), F.col("value").alias("y")),
                                        ["meter_id"], p), ["meter_id"])
    fitted = jan.join(coef, "meter_id").select(
        "meter_id", "ts", F.col("pos").cast("long"), F.lit("fit").alias("kind"),
        dot(F.col("coef"), feats).alias("yhat"), F.col("value").alias("actual"))
    t = forecast_targets(january_summary(jan)).join(coef, "meter_id")
    pos = (F.col("n") + F.col("h")).cast("double")
    ahead = t.select("meter_id", "ts", pos.cast("long").alias("pos"), F.lit("forecast").alias("kind"),
                     dot(F.col("coef"), _sine_trend_features(pos, F.col("n").cast("double"), F.col("day_len")))
                     .alias("yhat"), F.lit(None).cast("double").alias("actual"))
    return fitted.unionByName(ahead)


def run_sine_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return sine_trend_fit(read_prepared_series(spark, data_dir, until=TRAIN_END))
