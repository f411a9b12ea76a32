"""A folder of raw tables, and the silver and gold layers derived from it.

`Lake(spark, root)` reads `<root>/<table>.parquet` (a file or a folder of
files) and exposes the layers as lazily built DataFrames. Each layer is
built once per Lake, so one job that needs fact_sales twice plans it once;
Spark still decides what to compute, share and shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.contract import CONTRACT
from shoplens.operators.quality import silver_rows, tag_table
from shoplens.session import materialize

DEFAULT_START = dt.date(2024, 1, 1)
DEFAULT_END = dt.date(2025, 12, 31)


class Lake:
    """Raw tables under `root`, plus the derived layers for a period. A table
    given in `tables` takes the place of the one under `root`."""

    def __init__(self, spark: SparkSession, root: str, start: dt.date = DEFAULT_START,
                 end: dt.date = DEFAULT_END, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.start = start
        self.end = end
        self._raw: dict[str, DataFrame] = dict(tables or {})
        self._tagged: dict[str, DataFrame] = {}

    def compute_once(self, *layers: str) -> None:
        """Compute layers now, in this order, so that the results built on them read
        their rows instead of deriving them again."""
        for name in layers:
            setattr(self, name, materialize(getattr(self, name)))

    # -- raw (bronze) ---------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = self.spark.read.parquet(self.path(name))
        return self._raw[name]

    # -- silver -----------------------------------------------------------
    def tagged(self, name: str) -> DataFrame:
        """Cleaned rows of a contract table with their reject reason."""
        if name not in self._tagged:
            self._tagged[name] = tag_table(self.raw(name), CONTRACT[name])
        return self._tagged[name]

    def silver(self, name: str) -> DataFrame:
        """Rows the quality gate accepts, whether or not the table's breaker
        trips; the gate's own run decides what gets published."""
        return silver_rows(self.tagged(name))

    @cached_property
    def campaigns(self) -> DataFrame:
        from shoplens.plans.marketing import clean_campaigns
        return clean_campaigns(self.raw("mkt_campaigns"))

    @cached_property
    def actions(self) -> DataFrame:
        from shoplens.plans.marketing import unique_actions
        return unique_actions(self.raw("mkt_actions"))

    # -- gold ---------------------------------------------------------------
    @cached_property
    def dim_calendar(self) -> DataFrame:
        from shoplens.plans.dims import dim_calendar
        return dim_calendar(self.spark, self.start, self.end)

    @cached_property
    def dim_product(self) -> DataFrame:
        from shoplens.plans.dims import catalogue_products, dim_product
        return dim_product(catalogue_products(self.raw("products")), self.raw("sub_categories"),
                           self.raw("categories"))

    @cached_property
    def first_touch(self) -> DataFrame:
        from shoplens.plans.attribution import first_touch_attribution
        return first_touch_attribution(self.silver("ga_events"), self.campaigns, self.actions)

    @cached_property
    def dim_customer(self) -> DataFrame:
        from shoplens.plans.dims import dim_customer
        return dim_customer(self.silver("customers"), self.silver("shop_orders"), self.first_touch)

    @cached_property
    def fact_sales(self) -> DataFrame:
        from shoplens.plans.sales import fact_sales
        return fact_sales(self.silver("shop_orders"), self.silver("order_items"), self.dim_customer)

    @cached_property
    def dim_marketing_action(self) -> DataFrame:
        from shoplens.plans.marketing import dim_marketing_action
        return dim_marketing_action(self.campaigns, self.actions)

    @cached_property
    def fact_marketing_spend(self) -> DataFrame:
        from shoplens.plans.marketing import fact_marketing_spend
        return fact_marketing_spend(self.silver("mkt_spend"), self.actions)

    @cached_property
    def marketing_payback(self) -> DataFrame:
        from shoplens.plans.marketing import marketing_payback
        return marketing_payback(self.fact_sales, self.silver("mkt_spend"), self.actions,
                                 self.start, self.end)

    @cached_property
    def rfm_history(self) -> DataFrame:
        from shoplens.plans.rfm import rfm_history
        return rfm_history(self.dim_customer, self.fact_sales, self.start, self.end)

    @cached_property
    def rfm_scores(self) -> DataFrame:
        from shoplens.plans.rfm import rfm_scores
        return rfm_scores(self.rfm_history)

    @cached_property
    def rfm_segments(self) -> DataFrame:
        from shoplens.plans.rfm import rfm_segments
        return rfm_segments(self.rfm_history)

    @cached_property
    def rfm_legend(self) -> DataFrame:
        from shoplens.plans.rfm import rfm_legend
        return rfm_legend(self.spark)

    @cached_property
    def funnel_monthly(self) -> DataFrame:
        from shoplens.plans.funnel import funnel_monthly
        return funnel_monthly(self.silver("ga_events"), self.start, self.end)

    @cached_property
    def monthly_stats(self) -> DataFrame:
        from shoplens.plans.stats import monthly_stats
        return monthly_stats(self.dim_customer, self.fact_sales, self.start, self.end)

