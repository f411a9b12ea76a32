"""A Spark data source for the paginated marketing API.

`spark.read.format("marketing_api")` reads one endpoint (campaigns, actions
or spend). The first page, fetched when the read is planned, announces the
page count; the pages are then split into ranges and each range is fetched
by an executor task, so a long endpoint is read in parallel instead of page
after page. Requests carry a bearer token and a timeout, and a failing page
fails its task (which Spark retries) rather than silently truncating data.

Options: `base_url`, `endpoint`, `token`, `page_size` (default 50),
`pages_per_partition` (default 20), `timeout` seconds (default 10), and
`url_template` (default "{base_url}/{endpoint}?page={page}&size={size}"),
which can also point at recorded responses, such as `file://` URLs.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from shoplens.sources.marketing_api import ENDPOINT_ROWS

DEFAULT_TEMPLATE = "{base_url}/{endpoint}?page={page}&size={size}"


def fetch_page(options: dict, page: int) -> dict:
    """One API response (metadata and data) as a dict."""
    url = options.get("url_template", DEFAULT_TEMPLATE).format(
        base_url=options.get("base_url", "").rstrip("/"), endpoint=options["endpoint"],
        page=page, size=int(options.get("page_size", 50)))
    request = urllib.request.Request(url)
    if options.get("token"):
        request.add_header("Authorization", f"Bearer {options['token']}")
    with urllib.request.urlopen(request, timeout=float(options.get("timeout", 10))) as response:
        return json.loads(response.read().decode("utf-8"))


@dataclass
class PageRange(InputPartition):
    first: int
    last: int


class MarketingApiReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.options = dict(options)
        self.schema = schema

    def partitions(self) -> list[PageRange]:
        meta = fetch_page(self.options, 1)["metadata"]
        pages = int(meta.get("total_paginas") or 0)
        step = max(1, int(self.options.get("pages_per_partition", 20)))
        return [PageRange(p, min(p + step - 1, pages)) for p in range(1, pages + 1, step)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        names = self.schema.fieldNames()
        for page in range(partition.first, partition.last + 1):
            for row in fetch_page(self.options, page).get("data") or []:
                yield tuple(row.get(n) for n in names)


class MarketingApiDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "marketing_api"

    def schema(self) -> StructType:
        return ENDPOINT_ROWS[self.options["endpoint"]]

    def reader(self, schema: StructType) -> MarketingApiReader:
        return MarketingApiReader(self.options, schema)


def register(spark: SparkSession) -> None:
    """Make `spark.read.format("marketing_api")` available in the session."""
    spark.dataSource.register(MarketingApiDataSource)
