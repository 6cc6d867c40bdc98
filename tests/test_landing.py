"""The landing job's tables equal the separate jobs', and running it again changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.times import utc_text
from sensorlake.operators import decode as D
from sensorlake.operators import landing as LN
from sensorlake.operators import live as LV
from sensorlake.plans import anomaly, telemetry
from sensorlake.sources import tables
from tests.conftest import assert_same_rows


def test_tables_and_account_of_all_landed_messages(spark, sf0001, tmp_path):
    raw, devices, sensors = (tables.load(spark, sf0001, t) for t in ("raw_messages", "devices", "sensors"))
    path = str(tmp_path)
    LN.land_messages(raw.where("seq % 3 = 0"), devices, sensors, path)
    days = LN.land_messages(raw, devices, sensors, path).toPandas()
    wanted = {
        "series": anomaly.series_points(raw, devices),
        "feed": LV.live_feed(raw, devices, sensors),
        "quarantine": D.rejected_messages(raw, None, devices),
    }
    sizes = {}
    for name, want in wanted.items():
        got = spark.read.schema(schemas.SERIES).parquet(f"{path}/series") if name == "series" else spark.read.parquet(f"{path}/{name}")
        assert_same_rows(got.select(*want.columns).toPandas(), want.toPandas())
        sizes[name] = got.count()
    assert_same_rows(LN.device_snapshots(spark, path).toPandas(), telemetry.latest_health(spark, sf0001).toPandas())
    scorable = telemetry.decode_scoring_input(spark, sf0001).select("seq")
    stored, live = wanted["series"].select("seq"), wanted["feed"].where("kind = 'health'").select("seq")
    lost = raw.select("seq").distinct().join(scorable.union(stored).union(live).distinct(), "seq", "left_anti")
    assert days.n_landed.sum() == raw.select("seq").distinct().count()
    assert [days[c].sum() for c in ("n_stored", "n_health", "n_scorable", "n_lost")] == [x.count() for x in (stored, live, scorable, lost)]
    files = {f for f in tmp_path.rglob("part-*.parquet")}
    assert_same_rows(LN.land_messages(raw, devices, sensors, path).toPandas(), days)
    for name, size in sizes.items():
        assert spark.read.parquet(f"{path}/{name}").count() == size and files <= set(tmp_path.rglob("part-*.parquet"))


def test_dates_do_not_depend_on_the_session_time_zone(spark, sf0001):
    def dates():
        raw, devices = tables.load(spark, sf0001, "raw_messages"), tables.load(spark, sf0001, "devices")
        return anomaly.series_points(raw, devices).select("seq", F.col("event_date").cast("string")).toPandas()

    want = dates()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(dates(), want)
        text = spark.sql("select timestamp'2026-03-08 02:30:05.000070Z' as ts").select(utc_text(F.col("ts"))).first()[0]
        assert text == "2026-03-08T02:30:05.000070Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_copies_are_found_by_as_many_tasks_as_there_are_messages_for(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    raw = spark.range(1000).selectExpr("id % 900 as seq", "timestamp_seconds(id % 900) as ingest_ts", "cast(id % 900 as string) as payload")
    dealt = tables.dealt_messages(raw)
    assert dealt.count() == 900 and dealt.rdd.getNumPartitions() == 10
