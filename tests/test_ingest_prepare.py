"""Clean readings and prepared series against their SQL statements, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import assert_matches
from voltcast.operators.prepare import (PREPARED_SERIES_SQL, clean_readings_until, prepare_series, prepare_status, read_prepared_series,
                                        run_prepare_series)
from voltcast.sources import readings
from voltcast.sources.readings import CLEAN_READINGS_SQL, clean_readings, run_ingest_readings
from voltcast.sources.tables import METERS, READINGS


def test_clean_readings_match_sql(spark, sf_mid):
    n = assert_matches(run_ingest_readings(spark, sf_mid), CLEAN_READINGS_SQL, sf_mid, ["meter_id", "ts"])
    assert n > 0


def test_clean_readings_odd_rows(spark, odd_dir):
    assert_matches(run_ingest_readings(spark, odd_dir), CLEAN_READINGS_SQL, odd_dir, ["meter_id", "ts"])


def test_prepared_series_match_sql(spark, sf_mid):
    n = assert_matches(run_prepare_series(spark, sf_mid), PREPARED_SERIES_SQL, sf_mid, ["meter_id", "ts"])
    assert n > 0


def test_prepared_series_odd_rows(spark, odd_dir):
    assert_matches(run_prepare_series(spark, odd_dir), PREPARED_SERIES_SQL, odd_dir, ["meter_id", "ts"])


def _raw(spark, rows):
    recv = dt.datetime(2016, 1, 2)
    data = [(1, 10, t, v, f, i, r or recv) for (t, v, f, i, r) in rows]
    return spark.createDataFrame(data, READINGS)


def test_first_delivered_wins_and_layouts(spark):
    later = dt.datetime(2016, 1, 5)
    raw = _raw(spark, [
        ("2016-01-01T00:00:00Z", 1.0, "a", 1, None),
        ("2016-01-01 00:15:00", 2.0, "a", 2, None),
        ("2016-01-01T01:30:00+01:00", 3.0, "a", 3, None),   # 00:30 UTC
        ("2016-01-01T00:30:00Z", 9.0, "b", 1, later),       # later correction loses
        ("2016-02-30T00:00:00Z", 5.0, "a", 4, None),        # impossible date
        ("NaT", 5.0, "a", 5, None),
        ("  2016-01-01T00:45:00Z ", None, "a", 6, None),    # padded, null value kept
        ("2016-01-01T00:00:00Z", 1.0, "a", 1, None),        # exact copy
    ])
    got = {(r.ts, r.value) for r in clean_readings(raw).collect()}
    base = dt.datetime(2016, 1, 1)
    assert got == {(base, 1.0), (base + dt.timedelta(minutes=15), 2.0),
                   (base + dt.timedelta(minutes=30), 3.0), (base + dt.timedelta(minutes=45), None)}


def test_interpolation_and_edges(spark):
    t0 = dt.datetime(2016, 1, 1)
    clean = spark.createDataFrame(
        [(1, t0 + dt.timedelta(minutes=15 * k), v) for k, v in
         [(0, None), (1, 2.0), (2, None), (4, 6.0), (5, None)]],
        "meter_id long, ts timestamp, value double")
    meters = spark.createDataFrame([], METERS)
    rows = {r.ts: (r.value, r.filled) for r in prepare_series(clean, meters).collect()}
    got = [rows[t0 + dt.timedelta(minutes=15 * k)] for k in range(6)]
    want = [(2.0, True), (2.0, False), (2.0 + 4 / 3, True), (2.0 + 8 / 3, True), (6.0, False), (6.0, True)]
    assert [f for _, f in got] == [f for _, f in want]
    assert all(abs(a - b) < 1e-12 for (a, _), (b, _) in zip(got, want))


def test_single_instant_and_all_null_meters_give_no_rows(spark):
    t0 = dt.datetime(2016, 1, 1)
    clean = spark.createDataFrame(
        [(1, t0, 1.0), (2, t0, None), (2, t0 + dt.timedelta(hours=1), None)],
        "meter_id long, ts timestamp, value double")
    meters = spark.createDataFrame([], METERS)
    assert prepare_series(clean, meters).count() == 0


def test_ingest_writes_quarantine_and_counts(spark, tmp_path):
    later = dt.datetime(2016, 1, 5)
    lines = [("2016-01-01T00:00:00Z", 1.0, "a", 1, None), ("2016-01-01T00:00:00Z", 1.0, "a", 1, None),
             ("2016-01-01T00:00:00Z", 7.0, "b", 1, later), ("NaT", 5.0, "a", 2, None), ("2016-02-30T00:00:00Z", 5.0, "a", 3, None)]
    readings.ingest(_raw(spark, lines), str(tmp_path))
    assert [r.value for r in spark.read.parquet(f"{tmp_path}/clean").collect()] == [1.0]
    refused = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert {r.utc_timestamp for r in refused} == {"NaT", "2016-02-30T00:00:00Z"} and all(r.reject_reason for r in refused)
    counts = spark.read.json(f"{tmp_path}/counts").first()
    assert (counts.lines, counts.quarantined, counts.exact_copies, counts.superseded, counts.clean_rows) == (5, 2, 1, 1, 1)


def test_meters_without_a_series_have_a_reason(spark):
    t0 = dt.datetime(2016, 1, 1)
    clean = spark.createDataFrame([(1, t0, 1.0), (2, t0, None), (2, t0 + dt.timedelta(hours=1), None),
                                   (3, t0, 1.0), (3, t0 + dt.timedelta(hours=1), 2.0)], "meter_id long, ts timestamp, value double")
    meters = spark.createDataFrame([(m, 1, "c", "main", None, t0, None) for m in (1, 2, 3, 4)], METERS)
    assert {r.meter_id: r.status for r in prepare_status(clean, meters).collect()} == {
        1: "single_instant", 2: "no_values", 3: "ok", 4: "no_readings"}


def test_preparing_reads_and_joins_the_readings_once(spark, sf_small, capsys):
    read_prepared_series(spark, sf_small).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan parquet [meter_id") == 2 and plan.count("utc_timestamp:string") == 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_gaps_longer_than_a_value_and_nulls_at_the_edges(spark):
    t0, hour = dt.datetime(2016, 1, 1), dt.timedelta(hours=1)
    values = {0: None, 1: 2.0, 4: 8.0, 5: None, 7: None}
    clean = spark.createDataFrame([(1, t0 + k * hour, v) for k, v in values.items()], "meter_id long, ts timestamp, value double")
    meters = spark.createDataFrame([(1, 1, "c", "main", 3600, t0, None)], METERS)
    rows = prepare_series(clean, meters).orderBy("ts").collect()
    assert [(r.value, r.filled) for r in rows] == [(2.0, True), (2.0, False), (4.0, True), (6.0, True), (8.0, False),
                                                   (8.0, True), (8.0, True), (8.0, True)]


def test_layout_of_a_line_is_looked_at_once_to_filter_and_once_to_read(spark, sf_small):
    plan = readings.read_clean_readings(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 2


def test_series_until_an_instant_needs_few_later_lines(spark):
    start, until = dt.datetime(2016, 1, 31), dt.datetime(2016, 2, 1)
    hour = dt.timedelta(hours=1)
    # Made-up meters: 1 reads on, 2 has a gap of ten days at the cut, 3 has no declared step, 4 starts after the cut.
    hours = {1: range(0, 400), 2: [*range(0, 20), *range(260, 400)], 3: range(0, 400, 2), 4: range(30, 400)}
    raw = spark.createDataFrame([(m, 10, (start + h * hour).isoformat() + "Z", float(h * h), "made-up", h, until)
                                 for m, places in hours.items() for h in places], READINGS)
    meters = spark.createDataFrame([(m, 10, f"c{m}", "load", None if m == 3 else 3600, start, None) for m in hours], METERS)
    clean = clean_readings_until(raw, meters, until)
    whole = prepare_series(clean_readings(raw), meters).filter(F.col("ts") < F.lit(until))
    assert sorted(prepare_series(clean, meters).filter(F.col("ts") < F.lit(until)).collect()) == sorted(whole.collect())
    kept = {r.meter_id: r["count"] for r in clean.groupBy("meter_id").count().collect()}
    assert kept == {1: 24 * 5, 2: len(hours[2]), 3: len(hours[3])}
