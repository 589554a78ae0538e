"""Streaming dedup, the hourly table and batch merges: exact results, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from voltcast.operators.resample import hourly_mean
from voltcast.sources import merge as M
from voltcast.sources.readings import clean_readings
from voltcast.sources.tables import READINGS
from voltcast.streaming import readings_stream as S

T0 = dt.datetime(2016, 3, 1)


def _lines(spark, rows):
    return spark.createDataFrame(rows, READINGS)


def _delivery(day: int, rows):
    """Made-up reading lines delivered on ``day`` (days after T0)."""
    recv = T0 + dt.timedelta(days=day, hours=1)
    return [(m, 1, ts, v, f"m{m}_{day}.csv", i + 1, recv) for i, (m, ts, v) in enumerate(rows)]


FILES = [
    _delivery(0, [(1, "2016-03-01T00:00:00Z", 1.0), (1, "2016-03-01T00:15:00Z", 2.0),
                  (1, "2016-03-01T00:15:00Z", 9.0), (2, "garbage", 5.0)]),
    # A re-delivery of the first file and a correction line, which must both lose.
    _delivery(1, [(1, "2016-03-01T00:00:00Z", 7.0), (1, "2016-03-01 00:30:00", 3.0),
                  (2, "2016-03-01T01:00:00+01:00", None)]),
    _delivery(2, [(2, "2016-03-02T00:00:00Z", 4.0), (1, "2016-03-01T00:45:00Z", 5.0)]),
]


def _write_files(spark, folder, files, start=0):
    for i, rows in enumerate(files, start):
        _lines(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
        # Flatten into the landing folder in delivery order.
        part = os.path.join(folder, f"part{i}")
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.replace(os.path.join(part, name), os.path.join(folder, f"delivery-{i}.parquet"))


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_equals_batch_and_survives_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _write_files(spark, landing, FILES[:2])
    root = str(tmp_path / "job")
    S.run_reading_stream(spark, landing, root, file_glob="delivery-*.parquet")
    # New files arrive; the restarted job resumes from its checkpoint.
    _write_files(spark, landing, FILES[2:], start=2)
    out = S.run_reading_stream(spark, landing, root, file_glob="delivery-*.parquet")
    everything = _lines(spark, [r for f in FILES for r in f])
    want = clean_readings(everything)
    assert _sorted(S.clean_table(spark, out), ["meter_id", "ts", "value"]) == _sorted(want, ["meter_id", "ts", "value"])
    got_h = _sorted(S.hourly_table(spark, out), ["meter_id", "hour_start", "mean_kw", "n_values"])
    assert got_h == _sorted(hourly_mean(want), ["meter_id", "hour_start", "mean_kw", "n_values"])
    assert spark.read.parquet(out["quarantine"]).count() == 1


def test_merge_is_idempotent_and_order_free(spark, tmp_path):
    everything = _lines(spark, [r for f in FILES for r in f])
    want = _sorted(clean_readings(everything), ["meter_id", "ts", "value"])
    root = str(tmp_path / "merge")
    # Later batches first, one per job, then everything again (a replay).
    late = everything.filter(F.col("received_at") > T0 + dt.timedelta(days=1))
    M.merge_deliveries(spark, late, root, batches_per_job=1)
    assert _sorted(M.merge_deliveries(spark, everything, root, batches_per_job=1),
                   ["meter_id", "ts", "value"]) == want
    M.merge_lines(spark, everything, root)
    assert _sorted(M.clean_table(spark, root), ["meter_id", "ts", "value"]) == want


def test_merge_and_stream_by_uri(spark, tmp_path):
    """A folder named by a URI keeps what earlier batches stored; readings may be one file or a folder of many."""
    everything = _lines(spark, [r for f in FILES for r in f])
    want = _sorted(clean_readings(everything), ["meter_id", "ts", "value"])
    merged = M.merge_deliveries(spark, everything, f"file://{tmp_path}/merge", batches_per_job=1)
    assert _sorted(merged, ["meter_id", "ts", "value"]) == want
    everything.repartition(3).write.parquet(str(tmp_path / "data" / "readings.parquet"))
    streamed = S.run_stream_dedup_readings(spark, f"file://{tmp_path}/data")
    assert {r[:2] for r in _sorted(streamed, ["meter_id", "ts"])} == {r[:2] for r in want} and streamed.count() == len(want)


def test_small_files_share_a_batch(spark, tmp_path):
    """One batch takes all files that fit its size; with smaller batches the clean table is the same."""
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _write_files(spark, landing, FILES)
    tables = []
    for name, size, batches in (("large", S.BATCH_BYTES, 1), ("small", 1, len(FILES))):
        out = S.run_reading_stream(spark, landing, str(tmp_path / name), batch_bytes=size, file_glob="delivery-*.parquet")
        assert len([d for d in os.listdir(out["clean"]) if d.startswith("batch_id=")]) == batches
        tables.append((_sorted(S.clean_table(spark, out), ["meter_id", "ts"]), _sorted(S.hourly_table(spark, out), ["meter_id", "hour_start", "n_values"])))
    assert tables[0] == tables[1]
