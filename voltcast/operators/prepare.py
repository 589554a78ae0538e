"""Regular gap-free series from clean readings: step, grid, interpolation, edge fill.

Plan shape: the clean table is read once and hash-partitioned by ``meter_id`` once; the
gaps, the range and step of each meter, and the neighbours of each reading are windows that
reuse that layout. Missing instants are made from the reading before them, without a join.
Rows of one meter are bounded by its grid (at most 105 408 rows for a 5-minute meter-year),
so a meter always fits one task.

Who needs the series only up to some instant gets the same rows from few lines: what lies later
matters no more once a known value after that instant is found.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.session import new_folder
from voltcast.sources.readings import CLEAN_READINGS_CTE, clean_readings, names_instant_before, parse_readings, read_clean_readings
from voltcast.sources.tables import read_table

#: Time after an instant in which most meters have a known value, which fixes their series up to the instant.
NEXT_KNOWN = dt.timedelta(days=2)


def with_gaps(clean: DataFrame) -> DataFrame:
    """Add ``gap`` (seconds since the previous clean instant of the meter) and ``rn`` (1-based rank)."""
    w = Window.partitionBy("meter_id").orderBy("ts")
    return (clean
            .withColumn("gap", F.unix_seconds("ts") - F.unix_seconds(F.lag("ts").over(w)))
            .withColumn("rn", F.row_number().over(w)))


def gap_mode(gaps: DataFrame) -> DataFrame:
    """Most frequent gap per meter (ties: the smaller) and the number of distinct gaps."""
    counts = gaps.filter(F.col("gap").isNotNull()).groupBy("meter_id", "gap").count()
    best = F.max(F.struct(F.col("count"), (-F.col("gap")).alias("neg_gap")))
    return (counts.groupBy("meter_id")
            .agg(best.alias("best"), F.count(F.lit(1)).alias("n_distinct_steps"))
            .select("meter_id", (-F.col("best.neg_gap")).alias("mode_step_seconds"),
                    "n_distinct_steps"))


def clean_stats(gaps: DataFrame) -> DataFrame:
    """Per-meter counts, range, level and first gap of the clean readings."""
    return gaps.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.avg("value").alias("mean_kw"),
        F.min("value").alias("min_kw"),
        F.max("value").alias("max_kw"),
        F.max(F.when(F.col("rn") == 2, F.col("gap"))).alias("first_step_seconds"),
    )


def series_steps(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """Per meter with clean readings: range, counts and the step used for its grid.

    The step is the declared ``meters.step_seconds`` when present, else the most
    frequent gap between consecutive clean instants (ties: the smaller).
    """
    gaps = with_gaps(clean)
    declared = meters.select("meter_id", F.col("step_seconds").alias("declared_step_seconds"))
    return (clean_stats(gaps)
            .join(gap_mode(gaps), "meter_id", "left")
            .join(declared, "meter_id", "left")
            .withColumn("step_seconds",
                        F.coalesce(F.col("declared_step_seconds").cast("long"),
                                   F.col("mode_step_seconds")).cast("int")))


def _on_grid(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """Clean readings that sit on their meter's grid, with their place ``k`` on it and that of its end, ``last_k``.

    Windows by meter work out the range and the step (as :func:`series_steps` does), so the readings are read once.
    """
    whole = Window.partitionBy("meter_id")
    t = F.unix_seconds("ts")
    gaps = clean.filter(F.col("meter_id").isNotNull()).select(
        "meter_id", "ts", "value", (t - F.lag(t).over(whole.orderBy("ts"))).alias("gap"))
    ranges = gaps.select(
        "meter_id", "ts", "value", F.min(t).over(whole).alias("first_s"), F.max(t).over(whole).alias("last_s"),
        F.count(F.lit(1)).over(whole).alias("n_rows"), F.mode("gap", True).over(whole).alias("mode_step_seconds"))
    declared = meters.select("meter_id", F.col("step_seconds").cast("long").alias("declared"))
    step = F.coalesce("declared", "mode_step_seconds").cast("int")
    since = t - F.col("first_s")
    return (ranges.join(declared, "meter_id", "left").withColumn("step_seconds", step)
            .filter((F.col("n_rows") >= 2) & (F.col("step_seconds") > 0))
            .filter(since % F.col("step_seconds") == 0)
            .select("meter_id", "ts", "value", "step_seconds", "first_s",
                    F.floor(since / F.col("step_seconds")).alias("k"),
                    F.floor((F.col("last_s") - F.col("first_s")) / F.col("step_seconds")).alias("last_k")))


def _grid_instant() -> Column:
    """The instant of place ``i`` on a meter's grid."""
    return F.timestamp_seconds(F.col("first_s") + F.col("i") * F.col("step_seconds"))


def grid_with_readings(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """Grid rows marked with whether a clean line exists and its value.

    Columns: ``meter_id, ts, step_seconds, clean_value, present`` where ``present`` is
    true when a clean reading (possibly null-valued) sits on that grid instant.
    """
    following = F.lead("k").over(Window.partitionBy("meter_id").orderBy("ts"))
    places = F.sequence(F.col("k"), F.coalesce(F.col("next_k") - 1, F.col("last_k")))
    present = F.col("i") == F.col("k")
    return (_on_grid(clean, meters).withColumn("next_k", following).select("*", F.explode(places).alias("i"))
            .select("meter_id", _grid_instant().alias("ts"), "step_seconds",
                    F.when(present, F.col("value")).alias("clean_value"), present.alias("present")))


def prepare_series(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """Prepared series ``(meter_id, ts, value, step_seconds, filled)``, gap-free per meter.

    Each known value also gives the rows up to the next one, linear in time, and the first and last
    one fill the edges. Meters without any known value have no rows.
    """
    in_time = Window.partitionBy("meter_id").orderBy("ts")
    known = _on_grid(clean, meters).filter(F.col("value").isNotNull()).select(
        "*", F.lag("k").over(in_time).alias("previous_k"), F.lead("k").over(in_time).alias("next_k"),
        F.lead("value").over(in_time).alias("next_value"))
    places = F.sequence(F.when(F.col("previous_k").isNull(), F.lit(0).cast("long")).otherwise(F.col("k")),
                        F.coalesce(F.col("next_k") - 1, F.col("last_k")))
    v, i, k, step = (F.col(c) for c in ("value", "i", "k", "step_seconds"))
    between = v + (F.col("next_value") - v) * ((i - k) * step) / ((F.col("next_k") - k) * step)
    return (known.select("*", F.explode(places).alias("i"))
            .select("meter_id", _grid_instant().alias("ts"),
                    F.when((i > k) & F.col("next_k").isNotNull(), between).otherwise(v).alias("value"),
                    "step_seconds", (i != k).alias("filled")))


def prepare_status(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """Status per meter of the meters table: ``ok`` or why it gives no prepared rows."""
    steps = series_steps(clean, meters)
    m = meters.select("meter_id").join(steps, "meter_id", "left")
    status = (F.when(F.col("n_rows").isNull(), "no_readings")
              .when(F.col("n_rows") < 2, "single_instant")
              .when(F.col("n_rows") == F.col("n_null"), "no_values")
              .when(F.col("step_seconds").isNull() | (F.col("step_seconds") <= 0), "no_step")
              .otherwise("ok"))
    return m.select("meter_id", status.alias("status"))


def meters_until(raw: DataFrame, meters: DataFrame, until: dt.datetime) -> DataFrame:
    """Meters with a valid line before ``until``: ``meter_id, settled``.

    A meter is settled when its step is declared and all lines of an instant on its grid have a value, within
    ``NEXT_KNOWN`` after ``until``. Its later lines then change nothing before ``until``.
    """
    near = parse_readings(raw.filter(names_instant_before(until + NEXT_KNOWN))).filter(F.col("ts") < F.lit(until + NEXT_KNOWN))
    instants = near.groupBy("meter_id", F.when(F.col("ts") >= F.lit(until), F.unix_seconds("ts")).alias("t")).agg(
        F.min("ts").alias("first_ts"), F.max(F.col("value").isNull()).alias("doubtful"))
    declared = meters.select("meter_id", F.when(F.col("step_seconds") > 0, F.col("step_seconds").cast("long")).alias("step"))
    first = F.min("first_ts").over(Window.partitionBy("meter_id"))
    fixed = ~F.col("doubtful") & ((F.col("t") - F.unix_seconds("first_ts")) % F.col("step") == 0)
    return (instants.withColumn("first_ts", first).filter(F.col("first_ts") < F.lit(until)).join(declared, "meter_id", "left")
            .groupBy("meter_id").agg(F.coalesce(F.max(fixed), F.lit(False)).alias("settled")))


def clean_readings_until(raw: DataFrame, meters: DataFrame, until: dt.datetime) -> DataFrame:
    """The clean readings that the prepared series needs for its rows before ``until``."""
    lines = raw.join(F.broadcast(meters_until(raw, meters, until)), "meter_id")
    needed = ~F.col("settled") | names_instant_before(until + NEXT_KNOWN)
    # A line without a text gives no reading, and takes no time to parse.
    return clean_readings(lines.withColumn("utc_timestamp", F.when(needed, F.col("utc_timestamp"))))


def read_prepared_series(spark: SparkSession, data_dir: str, until: dt.datetime | None = None) -> DataFrame:
    """Prepared series of a data folder (readings and meters tables), or its rows before ``until``."""
    meters = read_table(spark, data_dir, "meters")
    if until is None:
        return prepare_series(read_clean_readings(spark, data_dir), meters)
    clean = clean_readings_until(read_table(spark, data_dir, "readings"), meters, until)
    return prepare_series(clean, meters).filter(F.col("ts") < F.lit(until))


def run_prepare_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared series, and the status of every meter, and return the series."""
    folder = new_folder(spark, "series")
    clean, meters = read_clean_readings(spark, data_dir), read_table(spark, data_dir, "meters")
    write_prepared_series(prepare_series(clean, meters), f"{folder}/prepared")
    prepare_status(clean, meters).write.parquet(f"{folder}/status")
    return spark.read.parquet(f"{folder}/prepared")


def write_prepared_series(prepared: DataFrame, path: str) -> None:
    """Write the prepared series, clustered by meter and sorted by time within files."""
    (prepared.repartition("meter_id").sortWithinPartitions("meter_id", "ts")
     .write.parquet(path))


def stored_series(prepared: DataFrame) -> DataFrame:
    """The series read back from a table of its own, for plans that need it several times."""
    path = new_folder(prepared.sparkSession, "prepared-series")
    write_prepared_series(prepared, path)
    return prepared.sparkSession.read.parquet(path)


# DuckDB statement of the step rule, the grid and the interpolation.
PREPARED_SERIES_CTE = CLEAN_READINGS_CTE + r""",
clean_gaps AS (
  SELECT meter_id, ts, value,
         epoch(ts)::BIGINT - epoch(lag(ts) OVER (PARTITION BY meter_id ORDER BY ts))::BIGINT AS gap,
         row_number() OVER (PARTITION BY meter_id ORDER BY ts) AS rn
  FROM clean_readings
),
gap_counts AS (
  SELECT meter_id, gap, count(*) AS c FROM clean_gaps WHERE gap IS NOT NULL GROUP BY meter_id, gap
),
gap_mode AS (
  SELECT meter_id, gap AS mode_step_seconds, count(*) OVER (PARTITION BY meter_id) AS n_distinct_steps
  FROM gap_counts
  QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY c DESC, gap) = 1
),
meter_steps AS (
  SELECT s.meter_id, s.first_ts, s.last_ts, s.n_rows,
         CAST(coalesce(m.step_seconds, g.mode_step_seconds) AS BIGINT) AS step
  FROM (SELECT meter_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_rows
        FROM clean_readings GROUP BY meter_id) s
  LEFT JOIN meters m ON m.meter_id = s.meter_id
  LEFT JOIN gap_mode g ON g.meter_id = s.meter_id
),
grid_k AS (
  SELECT meter_id, step, first_ts,
         unnest(range(0, (epoch(last_ts)::BIGINT - epoch(first_ts)::BIGINT) // step + 1)) AS k
  FROM meter_steps WHERE n_rows >= 2 AND step > 0
),
grid_rows AS (
  SELECT g.meter_id, g.step, g.first_ts + to_seconds(g.k * g.step) AS ts
  FROM grid_k g
),
grid_values AS (
  SELECT g.meter_id, g.ts, g.step, c.value AS clean_value, c.meter_id IS NOT NULL AS present
  FROM grid_rows g LEFT JOIN clean_readings c ON c.meter_id = g.meter_id AND c.ts = g.ts
),
grid_neighbours AS (
  SELECT *,
    last_value(CASE WHEN clean_value IS NOT NULL THEN ts END IGNORE NULLS) OVER w_prev AS pt,
    last_value(clean_value IGNORE NULLS) OVER w_prev AS pv,
    first_value(CASE WHEN clean_value IS NOT NULL THEN ts END IGNORE NULLS) OVER w_next AS nt,
    first_value(clean_value IGNORE NULLS) OVER w_next AS nv
  FROM grid_values
  WINDOW w_prev AS (PARTITION BY meter_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_next AS (PARTITION BY meter_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
prepared_series AS (
  SELECT meter_id, ts,
    CASE WHEN clean_value IS NOT NULL THEN clean_value
         WHEN pv IS NOT NULL AND nv IS NOT NULL
           THEN pv + (nv - pv) * (epoch(ts)::BIGINT - epoch(pt)::BIGINT) / (epoch(nt)::BIGINT - epoch(pt)::BIGINT)
         ELSE coalesce(pv, nv) END AS value,
    CAST(step AS INT) AS step_seconds,
    clean_value IS NULL AS filled
  FROM grid_neighbours
  WHERE pv IS NOT NULL OR nv IS NOT NULL
)
"""

PREPARED_SERIES_SQL = ("WITH " + PREPARED_SERIES_CTE
                       + "SELECT meter_id, ts, value, step_seconds, filled FROM prepared_series")
