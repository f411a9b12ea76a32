"""Reading the marketing API as it answers: page after page until the service says
that there is no next one.

A read is one endpoint at one time. It delivers all of its pages or, after the first
bad reply, nothing. `read_service` asks the live service and `replay_service` recorded
replies; `land_reads` writes what either delivers.
"""

from __future__ import annotations

import json
import logging
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import materialize
from shoplens.sources.marketing_api import BRONZE_NAMES, ENDPOINT_ROWS

log = logging.getLogger(__name__)

Reply = tuple[int | None, str | None]  # status and body; no status if the service didn't answer
PAGES = "recording bigint, endpoint string, page bigint, body string, error string"
AMOUNTS = {"spend": "spend_amount", "actions": "budget", "campaigns": "budget"}


def has_next_page(reply: Reply) -> bool:
    """Whether a good reply announces another page; a bad one raises ValueError."""
    status, body = reply
    if status is None:
        raise ValueError("no answer")
    if status != 200:
        raise ValueError(f"status {status}")
    try:
        answer = json.loads(body or "")
        more, data = answer["metadata"]["tem_proxima_pagina"], answer["data"]
    except (ValueError, KeyError, TypeError) as fault:
        raise ValueError(f"unreadable reply: {fault!r}") from fault
    if not isinstance(more, bool) or not isinstance(data, list):
        raise ValueError("unreadable reply: no paging flag or no rows")
    return more


def follow_pages(ask: Callable[[int], Reply]) -> Iterator[tuple[int, str | None, str | None]]:
    """Page number, body and error of each reply, until the last page or an error."""
    page, more = 1, True
    while more:
        reply = ask(page)
        try:
            more = has_next_page(reply)
        except ValueError as error:
            yield page, None, f"page {page}: {error}"
            return
        yield page, reply[1], None
        page += 1


def ask_service(base_url: str, token: str, endpoint: str, page: int, page_size: int = 50, timeout: float = 10) -> Reply:
    """One request, with the token, given up after `timeout` seconds. Replies saved to
    files, under a `file:` address, have no status and count as good."""
    request = urllib.request.Request(f"{base_url.rstrip('/')}/{endpoint}?page={page}&size={page_size}", headers={"Authorization": f"Bearer {token}"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status or 200, response.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as refused:
        return refused.code, None
    except OSError:  # includes timeouts and failed connections
        return None, None


def read_service(spark: SparkSession, base_url: str, token: str, recording: int = 1) -> DataFrame:
    """Ask the live service for every endpoint, each in a task of its own. Replies are
    fetched once: what is read later is what the service said."""
    reads = spark.createDataFrame([(recording, e) for e in ENDPOINT_ROWS], "recording bigint, endpoint string").repartition(len(ENDPOINT_ROWS), "endpoint")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for read in batch.itertuples():
                for page, body, error in follow_pages(lambda page, read=read: ask_service(base_url, token, read.endpoint, page)):
                    yield pd.DataFrame([(read.recording, read.endpoint, page, body, error)], columns=["recording", "endpoint", "page", "body", "error"])

    return materialize(reads.mapInPandas(fetch, PAGES))


def replay_service(replies: DataFrame) -> DataFrame:
    """The same reads from recorded replies (recording, endpoint, page, status, body).
    A page that wasn't recorded stands for a timeout."""
    reads = replies.select("recording").distinct().select("recording", F.explode(F.array(*[F.lit(e) for e in ENDPOINT_ROWS])).alias("endpoint"))

    def follow(read: pd.DataFrame, recorded: pd.DataFrame) -> pd.DataFrame:
        known = {r.page: (None if pd.isna(r.status) else int(r.status), r.body) for r in recorded.itertuples()}
        rows = [(r.recording, r.endpoint, *reply) for r in read.itertuples() for reply in follow_pages(lambda page: known.get(page, (None, None)))]
        return pd.DataFrame(rows, columns=["recording", "endpoint", "page", "body", "error"])

    keys = ["recording", "endpoint"]
    return reads.groupBy(*keys).cogroup(replies.select(*keys, "page", "status", "body").groupBy(*keys)).applyInPandas(follow, PAGES)


def land_reads(pages: DataFrame, bronze_root: str) -> DataFrame:
    """Write the rows of each complete read to bronze, one folder per table and
    recording, log the error of each failed one, and return a row per read: status,
    pages asked for, rows, and the sum of their spend or budget."""
    amounts = F.from_json("body", "data array<struct<spend_amount: double, budget: double>>")["data"]
    amount = F.when(F.col("endpoint") == "spend", amounts["spend_amount"]).otherwise(amounts["budget"])
    per_page = pages.select("recording", "endpoint", "error", F.size(amounts).alias("rows"),
                            F.aggregate(amount, F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0))).alias("amount"))
    reads = materialize(per_page.groupBy("recording", "endpoint").agg(
        F.max("error").alias("error"), F.count("*").alias("pages"), F.sum("rows").alias("rows"), F.sum("amount").alias("amount")))
    for failed in reads.where("error IS NOT NULL").toLocalIterator():
        log.warning("recording %s, %s: %s", failed.recording, failed.endpoint, failed.error)
    complete = pages.join(reads.where("error IS NULL AND rows > 0").select("recording", "endpoint"), ["recording", "endpoint"], "left_semi")
    for endpoint, name in BRONZE_NAMES.items():
        rows = F.from_json("body", f"data array<{ENDPOINT_ROWS[endpoint].simpleString()}>")["data"]
        complete.where(F.col("endpoint") == endpoint).select("recording", F.inline(rows)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("recording").parquet(f"{bronze_root.rstrip('/')}/{name}")
    kept = F.col("error").isNull()
    return reads.select("recording", "endpoint", F.when(kept, "success").otherwise("error").alias("status"),
                        *[F.when(kept, F.col(c)).alias(c) for c in ("pages", "rows", "amount")])
