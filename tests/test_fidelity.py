"""Nothing is lost or misread without a word: landing, published tables, dates and cells."""

import datetime as dt
import gzip
import os
import shutil

from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.functions.dates import parse_timestamp_text
from shoplens.functions.parsing import parse_list_column, parse_percent_column
from shoplens.session import output_root
from shoplens.sources.clickstream import ingest_clickstream_files
from shoplens.streaming.clickstream import read_bronze_events, run_clickstream_dedup


def test_damaged_files_are_reported_and_not_landed(spark, tmp_path):
    landing, bronze = tmp_path / "landing", str(tmp_path / "bronze")
    landing.mkdir()
    # Made-up events; the second export is cut off and the third is no gzip file.
    lines = "".join(f'{{"event_name": "view_item", "ga_session_id": "{i * 7919 % 10007}"}}\n' for i in range(20_000)).encode()
    packed = gzip.compress(lines)
    (landing / "a.json.gz").write_bytes(packed)
    (landing / "b.json.gz").write_bytes(packed[:len(packed) // 2])
    (landing / "c.json.gz").write_bytes(b"no gzip")
    (landing / "d.json").write_bytes(b"")
    (landing / "e.json").write_bytes(lines[:200].rsplit(b"\n", 1)[0] + b"\n{broken\n")
    report = {r.file: (r.status, r.rows, r.bad_rows) for r in ingest_clickstream_files(spark, str(landing), bronze).collect()}
    assert report["a.json.gz"] == ("ok", 20_000, 0) and report["d.json"] == ("ok", 0, 0) and report["e.json"][0] == "partial"
    assert report["b.json.gz"][:2] == report["c.json.gz"][:2] == ("failed", 0)
    (landing / "b.json.gz").write_bytes(packed)
    again = {r.file: (r.status, r.rows) for r in ingest_clickstream_files(spark, str(landing), bronze).collect()}
    assert again["b.json.gz"] == ("ok", 20_000) and "a.json.gz" not in again


def test_gates_and_tables_are_written(spark, sf001):
    tagged = jobs.quality_gate_marketing_spend(spark, sf001)
    base = output_root(spark, "gates")
    bad = tagged.where("reject_reason <> 'OK'").count()
    assert spark.read.parquet(f"{base}/quarantine/mkt_spend").count() == bad
    log = spark.read.parquet(f"{base}/quality_log").where("table_name = 'mkt_spend'").collect()
    assert log[-1].rows_quarantined == bad
    assert os.path.exists(f"{base}/silver/mkt_spend".removeprefix("file:")) == any(r.status != "critical" for r in log)
    stats = jobs.monthly_stats(spark, sf001)
    assert stats.count() == spark.read.parquet(output_root(spark, "tables/monthly_stats")).count() > 0


def test_only_real_times_are_read(spark):
    texts = ["2024-03-05 10:00:59", "2024-03-05T10:00:59", "2024-03-05", "2024-03-05 10:00:60", "2024-03-05 24:00:00", "2024-02-30", "2024-03-05\n", "2024-03-05 10:00"]
    found = [r.t for r in spark.createDataFrame([(t,) for t in texts], "x string").select(parse_timestamp_text(F.col("x")).alias("t")).collect()]
    assert found == [dt.datetime(2024, 3, 5, 10, 0, 59)] * 2 + [dt.datetime(2024, 3, 5)] + [None] * 5


def test_junk_cells_are_no_numbers(spark):
    row = spark.createDataFrame([("nan;12d,inf, 3.9;-2",)], "x string").select(parse_list_column(F.col("x")).alias("x")).first()
    assert row.x == [3, -2]
    cells = spark.createDataFrame([(c,) for c in ("nan", "inf", "12d", "12,5 %", "50")], "x string")
    assert [r.x for r in cells.select(parse_percent_column(F.col("x"), 0.25).alias("x")).collect()] == [0.25, 0.25, 0.25, 0.125, 0.5]


def test_broken_stream_lines_stay_out_of_bronze(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    # Made-up events, one of them broken on purpose.
    (tmp_path / "landing" / "a.json").write_text('{"event_name": "purchase"}\n{"event_name": "pur\n')
    run_clickstream_dedup(spark, str(tmp_path / "landing"), str(tmp_path / "bronze"), str(tmp_path / "progress"))
    assert [r.event_name for r in read_bronze_events(spark, str(tmp_path / "bronze")).collect()] == ["purchase"]
    broken = spark.read.parquet(str(tmp_path / "bronze_rejected")).collect()
    assert [(r.load_file, r._corrupt_record) for r in broken] == [("a.json", '{"event_name": "pur')]


def test_a_damaged_table_does_not_stop_the_report(spark, sf001, tmp_path):
    for name in ("categories", "sub_categories", "products"):
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path)
    whole = (tmp_path / "products.parquet").read_bytes()
    os.chmod(tmp_path / "products.parquet", 0o644)
    (tmp_path / "products.parquet").write_bytes(whole[:4] + bytes(len(whole) // 2) + whole[4 + len(whole) // 2:])
    report = jobs.audit_report(spark, str(tmp_path)).collect()
    assert [r.rule for r in report if r.table_name == "products"] == ["unreadable"]
    assert {r.table_name for r in report} == {"categories", "sub_categories", "products"}


def test_a_damaged_parent_table_leaves_its_children_audited(spark, sf001, tmp_path):
    for name in ("sub_categories", "products"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), tmp_path)
    # Damaged on purpose: the middle of the file is overwritten.
    parent = tmp_path / "sub_categories.parquet"
    whole = parent.read_bytes()
    os.chmod(parent, 0o644)
    parent.write_bytes(whole[:4] + bytes(len(whole) // 2) + whole[4 + len(whole) // 2:])
    rules = {(r.table_name, r.rule) for r in jobs.audit_report(spark, str(tmp_path)).collect()}
    assert {("sub_categories", "unreadable"), ("products", "foreign_key_unchecked")} <= rules
    assert any(table == "products" and rule != "foreign_key_unchecked" for table, rule in rules)
