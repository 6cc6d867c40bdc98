"""Streams equal their batch forms, also when stopped and restarted from the checkpoint."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorlake.operators import decode as D
from sensorlake.operators import latest as L
from sensorlake.operators import sessions as SS
from sensorlake.operators import views as V
from sensorlake.plans import anomaly, streams, telemetry, views
from sensorlake.plans.anomaly import series_points
from sensorlake.plans.streams import FEED_GAP, feed_silence, sessions_so_far
from sensorlake.sources import tables
from tests.conftest import assert_same_rows

PARTS = 4


def land(table_path: str, landing: str, parts: int = PARTS) -> list[str]:
    """Splits a table into arrival-ordered files (by seq), as a broker landing would."""
    t = pq.read_table(table_path).sort_by("seq")
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def staged(sf0001):
    """A landing folder that first holds half of the feed; ``release`` lands the rest."""
    root = tempfile.mkdtemp(prefix="stream-")
    hidden, landing = os.path.join(root, "later"), os.path.join(root, "landing")
    os.makedirs(hidden), os.makedirs(landing)
    files = land(os.path.join(sf0001, "raw_messages.parquet"), hidden)
    files = [*files[1:], files[0]]  # the oldest messages land last

    def put(some, at):
        for k, f in enumerate(some):
            shutil.copyfile(f, path := os.path.join(landing, os.path.basename(f)))
            os.utime(path, (at + k, at + k))

    put(files[: PARTS // 2], 1_700_000_000)

    def release():
        put(files[PARTS // 2:], 1_700_001_000)

    return root, landing, release


def test_a_second_landing_adds_points_and_a_repeated_one_nothing(spark, sf0001, tmp_path):
    from sensorlake.sources import series as S
    from sensorlake.sources.sinks import write_quarantine

    raw, devices = tables.load(spark, sf0001, "raw_messages"), tables.load(spark, sf0001, "devices")
    points = series_points(raw, devices)
    rejects = D.rejected_messages(raw, None, devices)
    for part in (0, 1, 0, 1):
        S.append_series(points.where(F.col("seq") % 2 == part), str(tmp_path / "series"))
        write_quarantine(rejects.where(F.col("seq") % 2 == part), str(tmp_path / "rejects"))
    got = S.read_series(spark, str(tmp_path / "series"))
    assert_same_rows(got.select(*points.columns).toPandas(), points.toPandas())
    assert_same_rows(spark.read.parquet(str(tmp_path / "rejects")).select(*rejects.columns).toPandas(), rejects.toPandas())


def test_a_repeated_alert_that_ranks_lower_brings_the_next_one_back(spark):
    """The feed is two alerts long.  A repeat moves one of them back within its millisecond."""
    columns = "user_id bigint, device_name string, sensor_id string, title string, message string, severity string, value double, ts timestamp, seq bigint"

    def alerts(*rows):
        texts = [f"(1, 'd', null, 't', '{m}', 'info', 1.0D, timestamp'2026-03-01 00:00:00.{us}', {seq}L)" for m, us, seq in rows]
        return spark.sql(f"select * from values {', '.join(texts)} as t(user_id, device_name, sensor_id, title, message, severity, value, ts, seq)").to(
            spark.createDataFrame([], columns).schema
        )

    first, repeat = alerts(("a", "500900", 1), ("b", "500800", 2), ("c", "500700", 3)), alerts(("a", "500100", 9))
    kept = V.alert_feed_rows(V.alert_feed_rows(first, 2).unionByName(V.alert_feed_rows(repeat, 2)), 2)
    for rows in (kept, first.unionByName(repeat)):
        assert [r.message for r in V.alert_feed(rows, 2).orderBy("rank").collect()] == ["b", "c"]


def test_late_readings_lengthen_join_and_open_sessions(spark):
    """Seconds after midnight, made up so that each batch changes what the ones before gave."""
    def batch(*seconds):
        return spark.createDataFrame([(1, s) for s in seconds], "user_id bigint, s bigint").selectExpr("user_id", "timestamp_seconds(s) as ts")

    batches = [batch(3590, 3620, 7200), batch(3605, 3598), batch(3612, 3612, 9000)]
    state = None
    for b in batches:
        new = sessions_so_far(b)
        state = new if state is None else sessions_so_far(state.unionByName(new))
    got = SS.join_buckets(state, ["user_id"], FEED_GAP).selectExpr(
        "unix_seconds(session_start) as a", "unix_seconds(last_ts) as b", "n_readings as n", "unix_seconds(silent_at) as silent"
    )
    assert sorted(map(tuple, got.collect())) == [(3590, 3620, 6, 3630), (7200, 7200, 1, 7210), (9000, 9000, 1, 9010)]


def test_streams_read_tables_stored_as_folders_and_empty_ones(spark, sf0001, tmp_path):
    folder, empty = str(tmp_path / "tables"), str(tmp_path / "empty")
    for name in ("raw_messages", "alert_messages", "devices", "sensors"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
        (table if name in ("devices", "sensors") else table.limit(0)).write.parquet(f"{empty}/{name}.parquet")
    for stream, batch in [
        (streams.latest_health_stream, telemetry.latest_health), (streams.live_feed_stream, views.live_feed),
        (streams.feed_silence_stream, streams.feed_silence), (streams.alert_feed_stream, views.alert_feed),
        (streams.sensor_state_stream, views.sensor_state), (streams.ingest_stream, anomaly.ingest_telemetry),
    ]:
        got = stream(spark, folder)
        assert_same_rows(got.toPandas(), batch(spark, sf0001).select(*got.columns).toPandas())
        assert stream(spark, empty).count() == 0
