"""The gold build: every model of the star schema, written in order.

Each table is written, then read back for the models that depend on it, so
a run never reads a stale file and each step starts from compact Parquet
instead of a long lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.lake import Lake

GOLD_TABLES = ("dim_calendar", "dim_product", "dim_customer", "fact_sales", "dim_marketing_action",
               "marketing_payback", "rfm_segments", "rfm_legend", "funnel_monthly", "monthly_stats")


def build_gold(lake: Lake, gold_root: str, parallelism: int = 4) -> DataFrame:
    """Write the ten gold tables under `gold_root` (overwriting) and return
    (table_name, rows) per table. A duplicated lookup key fails the build.

    Tables are built in three waves by dependency; the tables of a wave are
    independent, so their jobs are submitted together (Spark runs jobs from
    several threads concurrently) instead of one after another.
    """
    from concurrent.futures import ThreadPoolExecutor

    from shoplens.plans import marketing, rfm, sales, stats
    from shoplens.plans.funnel import funnel_monthly

    spark = lake.spark
    root = gold_root.rstrip("/")
    written: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame) -> None:
        path = f"{root}/{name}"
        df.write.mode("overwrite").parquet(path)
        written[name] = spark.read.parquet(path)

    def wave(tables: dict) -> None:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            for f in [pool.submit(put, name, build()) for name, build in tables.items()]:
                f.result()

    wave({
        "dim_calendar": lambda: lake.dim_calendar,
        "dim_product": lambda: lake.dim_product,
        "dim_customer": lambda: lake.dim_customer,
        "dim_marketing_action": lambda: marketing.dim_marketing_action(lake.campaigns, lake.actions),
        "rfm_legend": lambda: rfm.rfm_legend(spark),
        "funnel_monthly": lambda: funnel_monthly(lake.silver("ga_events"), lake.start, lake.end),
    })
    customers = written["dim_customer"]
    wave({"fact_sales": lambda: sales.fact_sales(lake.silver("shop_orders"), lake.silver("order_items"),
                                                 customers)})
    facts = written["fact_sales"]

    def segments() -> DataFrame:
        history = rfm.rfm_history(customers, facts, lake.start, lake.end)
        return rfm.rfm_segments(history)

    wave({
        "marketing_payback": lambda: marketing.marketing_payback(facts, lake.silver("mkt_spend"), lake.actions,
                                                                 lake.start, lake.end),
        "rfm_segments": segments,
        "monthly_stats": lambda: stats.monthly_stats(customers, facts, lake.start, lake.end),
    })
    rows = [(name, written[name].count()) for name in GOLD_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows bigint")
