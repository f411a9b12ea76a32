"""Streaming jobs on a tiny landing folder built here (made-up events)."""

import glob
import os
import shutil
import tempfile

from shoplens.streaming import clickstream
from shoplens.streaming.clickstream import (
    LANDING_SCHEMA, count_new_sessions, land_new_events, read_bronze_events, read_daily_funnel, run_clickstream_dedup, run_daily_funnel,
)

DAY1 = 1704103200000000  # 2024-01-01 10:00 UTC
DAY2 = DAY1 + 86_400_000_000


def _event(name, ts, session, pseudo="p1", date="2024-01-01", campaign_id=None):
    return (name, date, ts, None, pseudo, None, session, None, None, "google", "cpc", "BAU",
            campaign_id, None)


def _land(spark, root, file_name, events):
    rows = [e + (file_name,) for e in events]
    fields = [f.name for f in LANDING_SCHEMA.fields]
    df = spark.createDataFrame(rows, LANDING_SCHEMA).select(*fields)
    df.drop("load_file").coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(
        os.path.join(root, f"load_file={file_name}"))


def test_dedup_survives_restart_and_keeps_first_file(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing, bronze, ckpt = (os.path.join(base, p) for p in ("landing", "bronze", "ckpt"))
    a, b, c, d = (_event("session_start", DAY1 + i, f"s{i}") for i in range(4))
    _land(spark, landing, "ga_export_20240101_00.jsonl", [a, b, b])
    _land(spark, landing, "ga_export_20240102_00.jsonl", [a, c])
    run_clickstream_dedup(spark, landing, bronze, ckpt, files_per_batch=1)
    first = {(r.ga_session_id, r.first_file) for r in read_bronze_events(spark, bronze).collect()}
    assert first == {("s0", "ga_export_20240101_00.jsonl"), ("s1", "ga_export_20240101_00.jsonl"),
                     ("s2", "ga_export_20240102_00.jsonl")}
    # A stop, a new file, and a restart from the same checkpoint.
    _land(spark, landing, "ga_export_20240103_00.jsonl", [c, d, a])
    run_clickstream_dedup(spark, landing, bronze, ckpt, files_per_batch=1)
    rows = read_bronze_events(spark, bronze).collect()
    assert len(rows) == 4
    assert {r.ga_session_id: r.first_file for r in rows}["s3"] == "ga_export_20240103_00.jsonl"
    # Copies in one batch resolve to the smallest file.
    other = os.path.join(base, "bronze2")
    run_clickstream_dedup(spark, landing, other, os.path.join(base, "ckpt2"), files_per_batch=10)
    again = {r.ga_session_id: r.first_file for r in read_bronze_events(spark, other).collect()}
    assert again["s0"] == "ga_export_20240101_00.jsonl" and len(again) == 4


def test_daily_funnel_ignores_redelivery_and_bad_rows(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing, table, ckpt = (os.path.join(base, p) for p in ("landing", "table", "ckpt"))
    s1 = _event("session_start", DAY1, "a")
    v1 = _event("view_item", DAY1 + 5, "a")
    s2 = _event("session_start", DAY1 + 9, None, pseudo=None)
    late = _event("session_start", DAY2, "b", date="2024-01-02")
    bad_date = _event("session_start", DAY1, "c", date="20240101")
    bad_campaign = _event("session_start", DAY1, "d", campaign_id=0)
    _land(spark, landing, "ga_export_20240101_00.jsonl", [s1, v1, s2, bad_date, bad_campaign])
    run_daily_funnel(spark, landing, table, ckpt, files_per_batch=1)
    _land(spark, landing, "ga_export_20240103_00.jsonl", [s1, v1, late])
    run_daily_funnel(spark, landing, table, ckpt, files_per_batch=1)
    got = sorted((str(r.event_day), r.stage, r.sessions) for r in read_daily_funnel(spark, table).collect())
    assert got == [("2024-01-01", 1, 2), ("2024-01-01", 2, 1), ("2024-01-02", 1, 1)]
    # A batch that was cut off and runs again changes nothing, nor does one without funnel events.
    for rows in ([s1, v1, late], [bad_date]):
        count_new_sessions(spark.createDataFrame([r + ("again",) for r in rows], LANDING_SCHEMA), table)
        assert sorted((str(r.event_day), r.stage, r.sessions) for r in read_daily_funnel(spark, table).collect()) == got


def test_a_batch_reads_the_counted_sessions_once(spark, tmp_path, monkeypatch):
    first = [_event("view_item", DAY1, "a"), _event("view_item", DAY1 + 1, "a"), _event("view_item", DAY1, None, pseudo=None)]
    later = [*first, _event("view_item", DAY1 + 2, "b"), _event("view_item", DAY2, "a"), _event("view_item", None, "c")]
    table, read = f"{tmp_path}/table", []
    first, later = (spark.createDataFrame([e + ("file",) for e in rows], LANDING_SCHEMA) for rows in (first, later))

    def counts(at):
        return sorted((str(r.event_day), r.stage, r.sessions) for r in read_daily_funnel(spark, at).collect())

    count_new_sessions(first, table)
    # The first batch again, cut off between its two writes.
    shutil.copytree(table, f"{tmp_path}/cut_off")
    monkeypatch.setattr(clickstream, "read_written", lambda s, path, schema, f=clickstream.read_written: read.append(path) or f(s, path, schema))
    for at in (table, f"{tmp_path}/cut_off"):
        count_new_sessions(first, at)
        assert counts(at) == [("2024-01-01", 2, 2)]
        read.clear()
        count_new_sessions(later, at)
        assert read == [f"{at}_sessions"]
        assert counts(at) == [("2024-01-01", 2, 3), ("2024-01-02", 2, 1)]
        sessions = [tuple(r) for r in spark.read.parquet(f"{at}_sessions").collect()]
        assert len(sessions) == len(set(sessions)) == 4
        assert all(len(glob.glob(f"{day}/part-*")) == 1 for day in glob.glob(f"{at}/event_day=*"))


def test_a_batch_writes_one_file_per_day_and_more_for_a_busy_day(spark, tmp_path):
    days = {"2024-01-01": 60, "2024-01-02": 5, "no date": 7}
    rows = [_event("view_item", DAY1 + i, f"s{i}", date=day) for day, n in days.items() for i in range(n)]
    batch = spark.createDataFrame([r + (f,) for r in rows for f in ("b", "a")], LANDING_SCHEMA)
    bronze = f"{tmp_path}/bronze"

    def files():
        return {os.path.basename(d).split("=")[1]: len(glob.glob(f"{d}/part-*")) for d in glob.glob(f"{bronze}/event_day=*")}

    land_new_events(batch, bronze)
    assert files() == {"2024-01-01": 1, "2024-01-02": 1, "__HIVE_DEFAULT_PARTITION__": 1}
    # The same events again, with some new ones: only these are written, a busy day's to several files.
    more = [_event("view_item", DAY1 + i, f"s{i}", date="2024-01-01") for i in range(60, 160)] + [_event("view_item", DAY1, "new", date=None)]
    again = batch.unionByName(spark.createDataFrame([r + ("c",) for r in more], LANDING_SCHEMA))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        land_new_events(again, bronze, rows_per_file=30)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    found = files()
    assert found["2024-01-02"] == 1 and found["__HIVE_DEFAULT_PARTITION__"] == 2 and found["2024-01-01"] > 2
    got = sorted((r.event_date or "", r.ga_session_id, r.first_file) for r in read_bronze_events(spark, bronze).collect())
    assert got == sorted([(r[1], r[6], "a") for r in rows] + [(r[1] or "", r[6], "c") for r in more])
