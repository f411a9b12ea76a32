"""Landed pages of the paginated marketing API → bronze tables.

Each landed row holds one response: a JSON envelope with paging metadata
and a `data` array of rows of one endpoint. Pages fetched twice after a
restart are collapsed to the latest fetch, so landing is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

METADATA = T.StructType([
    T.StructField("total_registros", T.LongType()),
    T.StructField("total_paginas", T.LongType()),
    T.StructField("pagina_atual", T.LongType()),
    T.StructField("tamanho_pagina", T.LongType()),
    T.StructField("tem_proxima_pagina", T.BooleanType()),
])

ENDPOINT_ROWS = {
    "campaigns": T.StructType([
        T.StructField("campaign_id", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("code", T.StringType()), T.StructField("description", T.StringType()),
        T.StructField("start_date", T.StringType()), T.StructField("end_date", T.StringType()),
        T.StructField("budget", T.DoubleType())]),
    "actions": T.StructType([
        T.StructField("action_id", T.LongType()), T.StructField("campaign_id", T.LongType()),
        T.StructField("action_code", T.StringType()), T.StructField("objective", T.StringType()),
        T.StructField("source", T.StringType()), T.StructField("medium", T.StringType()),
        T.StructField("start_date", T.StringType()), T.StructField("end_date", T.StringType()),
        T.StructField("budget", T.DoubleType())]),
    "spend": T.StructType([
        T.StructField("date", T.StringType()), T.StructField("action_id", T.LongType()),
        T.StructField("spend_amount", T.DoubleType()), T.StructField("clicks", T.LongType()),
        T.StructField("impressions", T.LongType())]),
}

BRONZE_NAMES = {"campaigns": "mkt_campaigns", "actions": "mkt_actions", "spend": "mkt_spend"}


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per (endpoint, page): the latest fetch."""
    return pages.groupBy("endpoint", "page").agg(
        F.max_by("body", "fetched_at").alias("body"), F.max("fetched_at").alias("fetched_at"))


def endpoint_rows(pages: DataFrame, endpoint: str) -> DataFrame:
    """The data rows of one endpoint's latest pages, typed by its schema."""
    envelope = T.StructType([T.StructField("metadata", METADATA),
                             T.StructField("data", T.ArrayType(ENDPOINT_ROWS[endpoint]))])
    parsed = latest_pages(pages.where(F.col("endpoint") == endpoint)).select(
        F.from_json("body", envelope).alias("_p"))
    return parsed.select(F.inline("_p.data"))


def page_report(pages: DataFrame) -> DataFrame:
    """Per endpoint: distinct pages, data rows over used pages, and whether
    the set is complete (as many pages as announced, the last one saying
    there is no next page)."""
    envelope = T.StructType([T.StructField("metadata", METADATA),
                             T.StructField("data", T.ArrayType(T.StructType([])))])
    used = latest_pages(pages).select(
        "endpoint", "page", F.from_json("body", envelope).alias("_p"))
    agg = used.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.size("_p.data")).alias("rows"),
        F.max("_p.metadata.total_paginas").alias("_announced"),
        F.max_by("_p.metadata.tem_proxima_pagina", "page").alias("_last_has_next"))
    complete = (F.col("pages") == F.col("_announced")) & (F.col("_last_has_next") == F.lit(False))
    return agg.select("endpoint", F.col("pages").cast("bigint"), F.col("rows").cast("bigint"),
                      F.coalesce(complete, F.lit(False)).alias("complete"))


def land_api_pages(pages: DataFrame, bronze_root: str) -> DataFrame:
    """Write bronze campaigns, actions and spend from landed pages
    (overwriting) and return the page report; an endpoint without rows
    writes nothing."""
    report = page_report(pages)
    counts = {r.endpoint: r.rows for r in report.collect()}
    for endpoint, name in BRONZE_NAMES.items():
        if counts.get(endpoint):
            endpoint_rows(pages, endpoint).write.mode("overwrite").parquet(
                f"{bronze_root.rstrip('/')}/{name}.parquet")
    return report
