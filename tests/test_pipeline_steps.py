"""Steps of the writing jobs on small made-up tables: landing with restart,
the quality gate's routing and log, and an idempotent gold rebuild."""

import logging
import os
import tempfile

from pyspark.sql import functions as F

from shoplens.operators.contract import Field, TableContract
from shoplens.operators.quality import run_quality_gate
from shoplens.sources.clickstream import ingest_clickstream_files


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_landing_keeps_bad_lines_and_skips_landed_files(spark, caplog):
    base = tempfile.mkdtemp(prefix="landing-test-")
    landing, bronze = os.path.join(base, "landing"), os.path.join(base, "bronze")
    good = '{"event_name": "view_item", "event_date": "2024-01-01", "event_timestamp": 1, "ga_session_id": "s"}'
    _write(os.path.join(landing, "ga_export_20240101_00.jsonl"), [good, good])
    # A truncated line, as a broken export might hold (made up for the test).
    _write(os.path.join(landing, "ga_export_20240102_00.jsonl"), [good, '{"event_name": "purch'])
    report = {r.file: r for r in ingest_clickstream_files(spark, landing, bronze).collect()}
    assert report["ga_export_20240101_00.jsonl"].status == "ok"
    assert (report["ga_export_20240102_00.jsonl"].status, report["ga_export_20240102_00.jsonl"].bad_rows) == ("partial", 1)
    landed = spark.read.parquet(bronze)
    assert landed.count() == 4
    assert landed.where(F.col("_corrupt_record").isNotNull()).count() == 1
    again = ingest_clickstream_files(spark, landing, bronze, landed=report.keys())
    assert again.count() == 0 and spark.read.parquet(bronze).count() == 4
    with caplog.at_level(logging.WARNING):
        empty = ingest_clickstream_files(spark, os.path.join(base, "nothing"), bronze)
    assert empty.count() == 0 and "no new clickstream files" in caplog.text


def test_gate_publishes_silver_only_on_pass(spark):
    base = tempfile.mkdtemp(prefix="gate-test-")
    strict = TableContract("strict", (Field("id", "long", required=True),), key=("id",), tolerance_pct=0.0)
    loose = TableContract("loose", (Field("id", "long", required=True),), key=("id",), tolerance_pct=50.0)
    rows = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id bigint")
    results = {r.table_name: r for r in run_quality_gate(
        {"strict": rows, "loose": rows}, {"strict": strict, "loose": loose},
        f"{base}/silver", f"{base}/quarantine", f"{base}/log", "run-1")}
    assert results["strict"].status == "critical" and results["loose"].status == "critical"
    assert not os.path.exists(f"{base}/silver/strict")
    assert spark.read.parquet(f"{base}/quarantine/strict").count() == 3
    lenient = TableContract("lenient", (Field("id", "long", required=True),), key=("id",), tolerance_pct=80.0)
    run_quality_gate({"lenient": rows}, {"lenient": lenient}, f"{base}/silver", f"{base}/quarantine",
                     f"{base}/log", "run-2")
    assert [r.id for r in spark.read.parquet(f"{base}/silver/lenient").collect()] == [1]
    log = spark.read.parquet(f"{base}/log")
    assert sorted(r.run_id for r in log.select("run_id").distinct().collect()) == ["run-1", "run-2"]


def test_gold_build_is_idempotent(spark, sf001):
    from shoplens.lake import Lake
    from shoplens.plans.gold import GOLD_TABLES, build_gold

    base = tempfile.mkdtemp(prefix="gold-test-")
    first = {r.table_name: r.rows for r in build_gold(Lake(spark, sf001), base).collect()}
    before = sorted(map(tuple, spark.read.parquet(f"{base}/rfm_segments").collect()))
    second = {r.table_name: r.rows for r in build_gold(Lake(spark, sf001), base).collect()}
    assert list(first) == list(GOLD_TABLES) and first == second
    assert sorted(map(tuple, spark.read.parquet(f"{base}/rfm_segments").collect())) == before


def test_gate_run_agrees_with_quality_log(spark, sf001):
    from shoplens import jobs

    run = {r.table_name: tuple(r) for r in jobs.quality_gate(spark, sf001).collect()}
    log = {r.table_name: tuple(r) for r in jobs.quality_log(spark, sf001).collect()}
    assert len(run) == 10
    for name, row in log.items():
        assert run[name] == row


def test_landing_is_idempotent_without_a_landed_list(spark):
    base = tempfile.mkdtemp(prefix="landing-test-")
    landing, bronze = os.path.join(base, "landing"), os.path.join(base, "bronze")
    line = '{"event_name": "view_item", "event_date": "2024-01-01", "event_timestamp": 1}'
    _write(os.path.join(landing, "ga_export_20240101_00.jsonl"), [line, line])
    assert ingest_clickstream_files(spark, landing, bronze).count() == 1
    _write(os.path.join(landing, "ga_export_20240102_00.jsonl"), [line])
    report = ingest_clickstream_files(spark, landing, bronze).collect()
    assert [r.file for r in report] == ["ga_export_20240102_00.jsonl"]
    assert spark.read.parquet(bronze).count() == 3


def test_landing_reads_and_writes_exports_without_a_shuffle(spark):
    base = tempfile.mkdtemp(prefix="landing-test-")
    landing, bronze = os.path.join(base, "landing"), os.path.join(base, "bronze")
    names = [f"ga_export_2024010{i}_00.jsonl" for i in range(1, 5)]
    for i, name in enumerate(names):
        _write(os.path.join(landing, name), [f'{{"event_name": "view_item", "event_timestamp": {k}}}' for k in range(9 + i)])
    context = spark.sparkContext
    context.setJobGroup(base, "landing")
    try:
        report = ingest_clickstream_files(spark, landing, bronze)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(i) for i in tracker.getJobIdsForGroup(base)]
    assert jobs and all(len(j.stageIds) == 1 for j in jobs)
    for name in names:
        assert len([f for f in os.listdir(os.path.join(bronze, f"source_file={name}")) if f.startswith("part-")]) == 1
    assert sorted((r.file, r.rows) for r in report.collect()) == [(name, 9 + i) for i, name in enumerate(names)]
