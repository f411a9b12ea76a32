"""Replayed quarantines and refreshed monthly tables, on shop tables and small made-up rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.operators.contract import LONG, STRING, Field, TableContract
from shoplens.operators.quality_sql import REPLAY_QUARANTINE_SQL
from shoplens.operators.quality import run_gate, tag_table
from shoplens.operators.replay import replay_quarantine, without_breaker
from shoplens.plans.refresh import refresh_by_month
from tests.oracle import diff, rows_of_spark, rows_of_sql


def test_replay_matches_reference_sql(spark, sf001, duck001):
    assert diff(rows_of_spark(jobs.replay_quarantine(spark, sf001)), rows_of_sql(duck001, REPLAY_QUARANTINE_SQL)) is None


def test_replay_recovers_copies_once(spark, tmp_path):
    contract = TableContract("shops", (Field("id", LONG, required=True), Field("city", STRING, required=True)), key=("id",))
    rows = [(1, "Recife"), (2, "Natal"), (2, " Natal "), (3, "Belo"), (3, "Belém"), (4, None), (5, None), (5, None), (None, "Olinda"), (None, "Olinda")]
    tagged = tag_table(spark.createDataFrame(rows, "id long, city string"), contract)
    silver, quarantine = str(tmp_path / "silver"), str(tmp_path / "quarantine")
    run_gate(tagged, without_breaker(contract), silver, quarantine)

    def kept():
        return (sorted(map(tuple, spark.read.parquet(silver).collect())),
                sorted(map(tuple, spark.read.parquet(quarantine).select("id", "city", "reject_reason").collect()), key=str))

    report = replay_quarantine(spark, contract, silver, quarantine)
    assert sorted(tuple(r)[1:] for r in report.collect()) == [
        ("duplicate_key", "OK", 2, 1), ("duplicate_key", "duplicate_key", 2, 2), ("duplicate_key", "required:city", 2, 1),
        ("duplicate_key", "required:id", 2, 1), ("required:city", "required:city", 1, 1)]
    first = kept()
    assert first[0] == [(1, "Recife"), (2, "Natal")]
    assert len(first[1]) == 5
    replay_quarantine(spark, contract, silver, quarantine)
    assert kept() == first
    with pytest.raises(ValueError, match="blanks"):
        replay_quarantine(spark, TableContract("shops", (Field("id", LONG), Field("city", STRING, allow_blank=False)), key=("id",)), silver, quarantine)


def test_refresh_rewrites_only_months_that_change(spark, tmp_path):
    path = str(tmp_path / "table")

    def refresh(rows):
        table = spark.createDataFrame(rows, "day date, amount int").repartition(3)
        report = {r.month_end.month: tuple(r)[1:] for r in refresh_by_month(spark, table, path, "day").collect()}
        assert sorted(map(tuple, spark.read.parquet(path).select("day", "amount").collect())) == sorted(map(tuple, table.collect()))
        files = {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
        return report, files

    day = dt.date
    rows = [(day(2024, 1, 5), 1), (day(2024, 1, 5), 1), (day(2024, 2, 1), 2), (day(2024, 3, 1), 3)]
    assert refresh(rows)[0] == {1: (0, 2, True), 2: (0, 1, True), 3: (0, 1, True)}
    report, files = refresh(rows[::-1])
    assert report == {1: (2, 2, False), 2: (1, 1, False), 3: (1, 1, False)}
    changed = [rows[0], rows[2], (day(2024, 4, 9), 4)]  # one of two equal rows less, a month gone, a month more
    report, later = refresh(changed)
    assert report == {1: (2, 1, True), 2: (1, 1, False), 3: (1, 0, True), 4: (0, 1, True)}
    assert {f: t for f, t in files.items() if "2024-02" in f}.items() <= later.items()
    assert refresh(changed)[1] == later


def test_sales_fact_refresh_is_idempotent(spark, sf001):
    jobs.refresh_sales_fact(spark, sf001)
    again = jobs.refresh_sales_fact(spark, sf001)
    assert again.count() > 20
    assert again.where(F.col("rewritten") | (F.col("rows_before") != F.col("rows_after"))).count() == 0
