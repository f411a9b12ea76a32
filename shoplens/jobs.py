"""Runnable jobs: each takes a session and the folder of raw tables.

Every function here reads `<root>/<table>.parquet`, builds one result with
the operators of this package and returns it as a DataFrame (jobs that
write tables say so). They are the package's command surface; the operators
they call take DataFrames and can be composed directly.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shoplens.lake import Lake
from shoplens.operators.contract import CONTRACT, TableContract

log = logging.getLogger(__name__)


# -- quality gate -----------------------------------------------------------
def _gated(spark: SparkSession, root: str, table: str, logged: bool = True) -> DataFrame:
    """Gate one table: publish its silver rows if it passes and its quarantine
    always, log the run if asked, and return all rows with their tags."""
    from shoplens.operators.quality import run_quality_gate
    from shoplens.session import output_root

    lake, base = Lake(spark, root), output_root(spark, "gates")
    run_quality_gate({table: lake.raw(table)}, {table: CONTRACT[table]}, f"{base}/silver", f"{base}/quarantine",
                     f"{base}/quality_log" if logged else None, run_id=uuid4().hex)
    return lake.tagged(table)


def _published(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """Write a table under the session's warehouse and return what was written."""
    from shoplens.session import output_root

    path = output_root(spark, f"tables/{name}")
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quality_gate_orders(spark: SparkSession, root: str) -> DataFrame:
    """shop_orders cleaned and tagged with the first failing rule."""
    return _gated(spark, root, "shop_orders")


def quality_gate_order_items(spark: SparkSession, root: str) -> DataFrame:
    """order_items tagged with the first failing rule."""
    return _gated(spark, root, "order_items")


def quality_gate_customers(spark: SparkSession, root: str) -> DataFrame:
    """customers cleaned and tagged (required fields, e-mail, state)."""
    return _gated(spark, root, "customers")


def quality_gate_clickstream(spark: SparkSession, root: str) -> DataFrame:
    """ga_events projected to the clickstream contract and tagged."""
    return _gated(spark, root, "ga_events")


def quality_gate_marketing_spend(spark: SparkSession, root: str) -> DataFrame:
    """mkt_spend cleaned and tagged on its (date, action_id) key."""
    return _gated(spark, root, "mkt_spend")


def quality_gate_marketing_actions(spark: SparkSession, root: str) -> DataFrame:
    """mkt_actions cleaned and tagged on action_id."""
    return _gated(spark, root, "mkt_actions", logged=False)


def quality_gate_products(spark: SparkSession, root: str) -> DataFrame:
    """products cleaned and tagged."""
    return _gated(spark, root, "products", logged=False)


def quality_log(spark: SparkSession, root: str) -> DataFrame:
    """Quality-log rows of the five transactional tables."""
    from shoplens.operators.quality import quality_summary

    lake = Lake(spark, root)
    out = None
    for name in ("shop_orders", "order_items", "customers", "ga_events", "mkt_spend"):
        row = quality_summary(lake.tagged(name), name, CONTRACT[name].tolerance_pct)
        out = row if out is None else out.unionByName(row)
    return _published(spark, "quality_log", out)


# -- gold -------------------------------------------------------------------
def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).dim_product


def first_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).first_touch


def classify_traffic(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.plans.attribution import classify_traffic as classify

    return classify(Lake(spark, root).silver("ga_events"))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).dim_customer


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, "fact_sales", Lake(spark, root).fact_sales)


def allocate_order_charges(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.plans.sales import allocate_order_charges as allocate

    lake = Lake(spark, root)
    return allocate(lake.silver("shop_orders"), lake.silver("order_items"))


def dim_marketing_action(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).dim_marketing_action


def fact_marketing_spend(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).fact_marketing_spend


def marketing_payback(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).marketing_payback


def rfm_history(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).rfm_history


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return Lake(spark, root).rfm_scores


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, "rfm_segments", Lake(spark, root).rfm_segments)


def funnel_monthly(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, "funnel_monthly", Lake(spark, root).funnel_monthly)


def monthly_stats(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, "monthly_stats", Lake(spark, root).monthly_stats)


# -- measures ---------------------------------------------------------------
def _kpis():
    from shoplens.plans import kpis

    return kpis


def kpi_cac(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return _kpis().kpi_cac(lake.dim_customer, lake.marketing_payback, lake.actions, lake.start, lake.end)


def kpi_channel_return(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return _kpis().kpi_channel_return(lake.marketing_payback, lake.actions)


def kpi_cumulative_return(spark: SparkSession, root: str) -> DataFrame:
    return _kpis().kpi_cumulative_return(Lake(spark, root).marketing_payback)


def kpi_customer_base(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return _kpis().kpi_customer_base(lake.rfm_history, lake.fact_sales, lake.start, lake.end)


def kpi_churn_retention(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return _kpis().kpi_churn_retention(lake.rfm_history, lake.start, lake.end)


def kpi_average_ticket(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return _kpis().kpi_average_ticket(lake.fact_sales, lake.start, lake.end)


def kpi_segment_mix(spark: SparkSession, root: str) -> DataFrame:
    return _kpis().kpi_segment_mix(Lake(spark, root).rfm_segments)


def kpi_recurrence(spark: SparkSession, root: str) -> DataFrame:
    return _kpis().kpi_recurrence(Lake(spark, root).monthly_stats)


def kpi_funnel_conversion(spark: SparkSession, root: str) -> DataFrame:
    return _kpis().kpi_funnel_conversion(Lake(spark, root).funnel_monthly)


def kpi_abandonment_loss(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    k = _kpis()
    return k.kpi_abandonment_loss(lake.funnel_monthly,
                                  k.kpi_average_ticket(lake.fact_sales, lake.start, lake.end))


def kpi_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    return _kpis().kpi_year_over_year(Lake(spark, root).monthly_stats)


def kpi_executive_summary(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    lake.compute_once("dim_customer", "fact_sales")
    k = _kpis()
    churn = k.kpi_churn_retention(lake.rfm_history, lake.start, lake.end)
    cac = k.kpi_cac(lake.dim_customer, lake.marketing_payback, lake.actions, lake.start, lake.end)
    return k.kpi_executive_summary(lake.monthly_stats, lake.marketing_payback, churn, cac)


def kpi_ltv_12m(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return _kpis().kpi_ltv_12m(lake.fact_sales, lake.start, lake.end)


def kpi_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return _kpis().kpi_cohort_retention(Lake(spark, root).fact_sales)


def kpi_top_customers(spark: SparkSession, root: str) -> DataFrame:
    return _kpis().kpi_top_customers(Lake(spark, root).fact_sales)


def kpi_promo_only_customers(spark: SparkSession, root: str) -> DataFrame:
    return _kpis().kpi_promo_only_customers(Lake(spark, root).silver("shop_orders"))


def kpi_at_risk_list(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return _kpis().kpi_at_risk_list(lake.rfm_segments, lake.dim_customer, lake.rfm_legend, lake.end)


def reconcile_orders_events(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return _kpis().reconcile_orders_events(lake.silver("shop_orders"), lake.silver("ga_events"))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake(spark, root)
    return _kpis().approx_order_value_quantiles(lake.silver("shop_orders"), lake.start, lake.end)


def kpi_funnel_by_region(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.plans.funnel import funnel_by_region

    lake = Lake(spark, root)
    return funnel_by_region(lake.silver("ga_events"), lake.start, lake.end)


def approx_distinct_sessions_monthly(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.plans.funnel import approx_distinct_sessions

    lake = Lake(spark, root)
    return approx_distinct_sessions(lake.silver("ga_events"), lake.start, lake.end)


# -- audits and profiles ------------------------------------------------------
PRIMARY_KEYS = {
    "shop_orders": ("order_id",), "order_items": ("order_item_id",), "customers": ("customer_id",),
    "products": ("product_id",), "categories": ("category_id",),
    "sub_categories": ("sub_category_id",), "mkt_campaigns": ("campaign_id",),
    "mkt_actions": ("action_id",), "mkt_spend": ("date", "action_id"),
}

FOREIGN_KEYS = (
    ("sub_categories", "category_id", "categories", "category_id"),
    ("products", "sub_category_id", "sub_categories", "sub_category_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("mkt_spend", "action_id", "mkt_actions", "action_id"),
    ("mkt_actions", "campaign_id", "mkt_campaigns", "campaign_id"),
)

# Business rules over the orders and customers as stored, with their date
# columns read as yyyy-MM-dd[( |T)HH:mm:ss]; each returns an error count.
BUSINESS_RULES = {
    "delivered_before_shipped":
        "SELECT count(*) FROM {shop_orders} WHERE delivery_date < shipped_date",
    "ordered_before_signup":
        "SELECT count(*) FROM {shop_orders} o JOIN {customers} c ON o.customer_id = c.customer_id "
        "WHERE CAST(to_date(o.order_date) AS TIMESTAMP_NTZ) < c.signup_date",
}


def _union(frames):
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out


def audit_primary_key(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.operators.audits import audit_primary_key as pk

    lake = Lake(spark, root)
    return _union(pk(lake.raw(t), t, key) for t, key in PRIMARY_KEYS.items())


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.operators.audits import audit_foreign_key

    lake = Lake(spark, root)
    return _union(audit_foreign_key(lake.raw(c), c, cc, lake.raw(p), p, pc)
                  for c, cc, p, pc in FOREIGN_KEYS)


def audit_sql_rule(spark: SparkSession, root: str) -> DataFrame:
    import uuid

    from pyspark.sql import functions as F

    from shoplens.functions.dates import parse_timestamp_text
    from shoplens.operators.audits import run_sql_rules

    lake = Lake(spark, root)
    tag = uuid.uuid4().hex[:8]
    views = {"shop_orders": f"rule_orders_{tag}", "customers": f"rule_customers_{tag}"}
    lake.raw("shop_orders").withColumns({
        c: parse_timestamp_text(F.col(c)) for c in ("order_date", "shipped_date", "delivery_date")
    }).createOrReplaceTempView(views["shop_orders"])
    lake.raw("customers").withColumn(
        "signup_date", parse_timestamp_text(F.col("signup_date"))
    ).createOrReplaceTempView(views["customers"])
    try:
        return run_sql_rules(spark, {n: sql.format(**views) for n, sql in BUSINESS_RULES.items()})
    finally:
        for v in views.values():
            spark.catalog.dropTempView(v)


def reconcile_order_totals(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.operators.audits import reconcile_order_totals as reconcile

    lake = Lake(spark, root)
    return reconcile(lake.raw("shop_orders"), lake.raw("order_items"))


def profile_numeric(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.operators.profiling import profile_numeric as profile

    return profile(Lake(spark, root).raw("order_items"), CONTRACT["order_items"].columns)


def profile_categorical(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.operators.profiling import profile_categorical as profile

    cols = ["order_date", "shipped_date", "delivery_date", "order_status", "payment_method",
            "transaction_id", "action_code"]
    return profile(Lake(spark, root).raw("shop_orders"), cols)


def audit_schema(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.operators.audits import audit_schema as schema
    from shoplens.sources.tables import find_table

    names = ("shop_orders", "order_items", "customers", "ga_events", "mkt_spend")
    tables = {n: find_table(spark, root, n) for n in names}
    return schema(spark, tables, {n: CONTRACT[n] for n in names})


def audit_nulls_blanks(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.operators.audits import audit_nulls_blanks as audit

    return audit(Lake(spark, root).raw("customers"), CONTRACT["customers"],
                 ["first_name", "email", "city", "state"])


def audit_types(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.operators.audits import audit_types as audit

    return audit(Lake(spark, root).raw("shop_orders"), CONTRACT["shop_orders"])


def audit_unique(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.operators.audits import audit_unique as audit

    lake = Lake(spark, root)
    return audit(lake.raw("customers"), "customers", ["customer_id"]).unionByName(
        audit(lake.raw("products"), "products", ["name"]))


def audit_numeric(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.operators.audits import audit_numeric as audit

    return audit(Lake(spark, root).raw("order_items"), CONTRACT["order_items"])


def audit_regex(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.operators.audits import audit_regex as audit

    return audit(Lake(spark, root).raw("customers"), CONTRACT["customers"])


def audit_domain(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.operators.audits import audit_domain as audit

    return audit(Lake(spark, root).raw("customers"), CONTRACT["customers"])


def audit_report(spark: SparkSession, root: str, contracts: dict[str, TableContract] = CONTRACT) -> DataFrame:
    """Every audit on every contract table, stacked: missing and extra columns,
    nulls and blanks, types, zero and negative values, patterns, domains, primary
    and unique keys, orphan rows of each declared foreign key, and orders whose
    total disagrees with their lines. Absent tables are skipped. A table that
    can't be audited, because a file is damaged or a column missing, has one row
    with the rule `unreadable`; a comparison that fails because of another table
    has a row whose rule ends in `_unchecked`. The rest is reported all the same."""
    from pyspark.sql import functions as F

    from shoplens.operators import audits as A
    from shoplens.sources.tables import find_table

    schema = "table_name string, column_name string, rule string, errors long"

    def own_checks(df: DataFrame, name: str, contract: TableContract) -> DataFrame:
        blank = [f.name for f in contract.fields if (f.required or not f.allow_blank) and f.type == "string"]
        parts = [A.report(df, name, A.null_blank_checks(df, contract, blank) + A.type_checks(df, contract)
                          + A.numeric_checks(df, contract) + A.pattern_checks(df, contract) + A.domain_checks(df, contract))]
        if contract.key:
            parts.append(A.audit_primary_key(df, name, contract.key))
        uniques = [f.name for f in contract.fields if f.unique and f.name not in contract.key]
        if uniques:
            parts.append(A.audit_unique(df, name, uniques))
        return _union(parts)

    def counted(name: str, column: str, rule: str, result: DataFrame, errors: str) -> DataFrame:
        return result.where(F.col(errors) > 0).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), F.col(errors).alias("errors"))

    def settled(name: str, column: str | None, fault: str, audit: Callable[[], DataFrame]) -> DataFrame:
        # A few rows, computed here so that a fault stays with its audit.
        try:
            return spark.createDataFrame(audit().collect(), schema)
        except Exception as error:
            log.warning("%s: %s: %s", name, fault, str(error).split("\n")[0])
            faults.add((name, fault))
            return spark.createDataFrame([(name, column, fault, 1)], schema)

    found = {n: t for n in contracts if (t := find_table(spark, root, n)) is not None}
    frames, faults = [], set()
    for name, df in found.items():
        contract = contracts[name]
        differing = ([(name, c, "missing_column", 1) for c in contract.columns if c not in df.columns]
                     + [(name, c, "extra_column", 1) for c in df.columns if c not in contract.columns])
        frames += [spark.createDataFrame(differing, schema), settled(name, None, "unreadable", lambda: own_checks(df, name, contract))]
        for f in contract.fields:
            parent = found.get(f.references[0]) if f.references else None
            if parent is not None and (name, "unreadable") not in faults:
                frames.append(settled(name, f.name, "foreign_key_unchecked", lambda: counted(
                    name, f.name, "foreign_key", A.audit_foreign_key(df, name, f.name, parent, *f.references), "orphan_rows")))
    if {"shop_orders", "order_items"} <= set(found) and ("shop_orders", "unreadable") not in faults:
        frames.append(settled("shop_orders", "gross_amount", "order_total_unchecked", lambda: counted(
            "shop_orders", "gross_amount", "order_total", A.reconcile_order_totals(found["shop_orders"], found["order_items"]), "mismatched")))
    return _union(frames)


# -- commerce -----------------------------------------------------------------
def price_items_asof(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.plans.commerce import price_items_asof as asof

    lake = Lake(spark, root)
    return asof(lake.silver("order_items"), lake.silver("shop_orders"), lake.raw("price_changes"),
                lake.raw("products"))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.plans.commerce import order_totals as totals

    lake = Lake(spark, root)
    return totals(lake.silver("shop_orders"), lake.silver("order_items"))


def shipping_by_region(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.plans.commerce import shipping_by_region as shipping

    lake = Lake(spark, root)
    return shipping(lake.silver("shop_orders"), lake.silver("customers"))


def campaign_daily_share(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.plans.commerce import campaign_daily_share as shares

    lake = Lake(spark, root)
    return shares(lake.actions, lake.start, lake.end)


def campaign_catalog(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.plans.commerce import campaign_catalog as catalog

    lake = Lake(spark, root)
    return catalog(lake.raw("mkt_actions"), lake.raw("mkt_campaigns"))


def budget_rollup(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.plans.marketing import budget_rollup as rollup

    lake = Lake(spark, root)
    return rollup(lake.silver("mkt_spend"), lake.actions, lake.campaigns)


def stitch_session_identity(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.plans.commerce import stitch_session_identity as stitch

    lake = Lake(spark, root)
    return stitch(lake.silver("ga_events"), lake.silver("shop_orders"), lake.silver("customers"))


def enrich_utm(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.plans.commerce import enrich_utm as enrich

    lake = Lake(spark, root)
    return enrich(lake.silver("shop_orders"), lake.actions, lake.campaigns)


# -- pipelines that write tables ----------------------------------------------
def _out(spark: SparkSession, name: str) -> str:
    from shoplens.session import output_root

    return output_root(spark, name)


def gold_build(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the gold star schema under the session's warehouse folder."""
    from shoplens.plans.gold import build_gold

    return build_gold(Lake(spark, root), _out(spark, "gold"))


def quality_gate(spark: SparkSession, root: str, contracts: dict[str, TableContract] = CONTRACT) -> DataFrame:
    """Gate all contract tables into silver and quarantine folders and
    append to the quality log; returns this run's log rows."""
    import uuid

    from shoplens.operators.quality import run_quality_gate

    lake = Lake(spark, root)
    base = _out(spark, "quality")
    run_id = uuid.uuid4().hex
    results = run_quality_gate({n: lake.raw(n) for n in contracts}, contracts, f"{base}/silver",
                               f"{base}/quarantine", f"{base}/quality_log", run_id)
    rows = [(r.table_name, r.rows_read, r.rows_kept, r.rows_quarantined, float(r.reject_pct), r.status)
            for r in results]
    from shoplens.operators.quality import QUALITY_LOG_SCHEMA

    return spark.createDataFrame(rows, QUALITY_LOG_SCHEMA)


def quality_gate_custom(spark: SparkSession, root: str, contracts: dict[str, TableContract]) -> DataFrame:
    """Gate one table by a contract of the user's own: publish its silver rows if it
    passes and its quarantine always, log the run and return all rows with their tags."""
    from shoplens.operators.quality import run_quality_gate, tag_table

    if len(contracts) != 1:
        raise ValueError(f"a contract for one table is needed, not for {sorted(contracts)}")
    ((name, contract),) = contracts.items()
    base, table = _out(spark, "gates_custom"), Lake(spark, root).raw(name)
    run_quality_gate({name: table}, contracts, f"{base}/silver", f"{base}/quarantine", f"{base}/quality_log", run_id=uuid4().hex)
    return tag_table(table, contract)


def replay_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Gate customers, orders and order lines, then bring back the quarantined rows
    that were only delivered twice. Rows are judged one by one here, so a table's
    share of rejected rows doesn't hold its silver rows back."""
    from shoplens.operators.quality import run_quality_gate
    from shoplens.operators.replay import replay_quarantine as replay
    from shoplens.operators.replay import without_breaker

    lake, base = Lake(spark, root), _out(spark, "replay")
    contracts = {n: without_breaker(CONTRACT[n]) for n in ("customers", "shop_orders", "order_items")}
    run_quality_gate({n: lake.raw(n) for n in contracts}, contracts, f"{base}/silver", f"{base}/quarantine", None, run_id=uuid4().hex)
    return _union(replay(spark, c, f"{base}/silver/{n}", f"{base}/quarantine/{n}") for n, c in contracts.items())


def refresh_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """Bring the sales fact kept by month up to date with the raw tables, rewriting
    only the months that change; the first run writes them all."""
    from shoplens.plans.refresh import refresh_by_month

    return refresh_by_month(spark, Lake(spark, root).fact_sales, _out(spark, "sales_by_month"), "sale_date")


def ingest_erp_extract(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.sources.erp import WHOLE_TABLES
    from shoplens.sources.erp import ingest_erp_extract as ingest

    lake = Lake(spark, root)
    names = (*WHOLE_TABLES, "shop_orders", "order_items")
    return ingest(spark, {n: lake.raw(n) for n in names}, _out(spark, "bronze_erp"))


def extract_since_cutoff(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.sources.erp import extract_since_cutoff as extract

    lake = Lake(spark, root)
    return extract(lake.raw("shop_orders"), lake.raw("order_items"))


def ingest_marketing_api(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.sources.marketing_api import land_api_pages

    return land_api_pages(Lake(spark, root).raw("api_pages"), _out(spark, "bronze_marketing"))


def live_marketing_api(spark: SparkSession, root: str) -> DataFrame:
    """Read the marketing API's endpoints from recorded replies and land what each read delivers."""
    from shoplens.sources.marketing_service import land_reads, replay_service

    return land_reads(replay_service(Lake(spark, root).raw("api_responses")), _out(spark, "bronze_marketing_live"))


def ingest_manifest(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.sources.clickstream import ingest_manifest as manifest

    return manifest(Lake(spark, root).raw("ga_events"))


def export_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Write shop_orders as JSON lines and read the files back."""
    from shoplens.sources.exports import export_jsonl as export
    from shoplens.sources.exports import read_jsonl

    orders = Lake(spark, root).raw("shop_orders")
    path = _out(spark, "export_jsonl/shop_orders")
    export(orders, path)
    return read_jsonl(spark, path, orders.schema)


def export_json_array(spark: SparkSession, root: str) -> DataFrame:
    """Write customers as JSON-array documents of at most 10,000 rows."""
    from shoplens.sources.exports import export_json_array as export

    customers = Lake(spark, root).raw("customers")
    return export(customers, _out(spark, "export_json_array/customers"), max_rows=10_000)


def export_relational(spark: SparkSession, root: str) -> DataFrame:
    """Write fact_sales to an embedded, process-local database and read it
    back (money as double)."""
    import uuid

    from shoplens.sources.erp import read_jdbc_table
    from shoplens.sources.exports import export_relational as export

    url = f"jdbc:derby:memory:shoplens_{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    export(Lake(spark, root).fact_sales, url, "fact_sales", props)
    back = read_jdbc_table(spark, url, "fact_sales", "order_id", properties=props)
    # Derby reports unquoted identifiers in upper case.
    return back.toDF(*[c.lower() for c in back.columns])


def sink_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Write silver events with one output per landed file, sorted by time."""
    from pyspark.sql import functions as F

    from shoplens.operators.quality import OK, REASON, tag_table
    from shoplens.sources.sinks import file_report, sink_by_file

    tagged = tag_table(Lake(spark, root).raw("ga_events"), CONTRACT["ga_events"], keep=("load_file",))
    silver = tagged.where(F.col(REASON) == OK).drop(REASON)
    path = _out(spark, "silver_events_by_file")
    sink_by_file(silver, path)
    return file_report(spark, path)


def normalize_locale(spark: SparkSession, root: str) -> DataFrame:
    from shoplens.operators.cleansing import normalize_locale as normalize

    return normalize(Lake(spark, root).raw("shop_orders"))


def load_contract_tables(spark: SparkSession, root: str) -> DataFrame:
    """Register every contract table found under `root` as a view named
    after it and report which were found, with their row counts."""
    from pyspark.sql import functions as F

    from shoplens.sources.tables import load_contract_tables as load

    found = load(spark, root, CONTRACT)
    out = None
    for name in CONTRACT:
        if name in found:
            part = found[name].agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(True).alias("found"), F.col("rows").cast("bigint"))
        else:
            part = spark.createDataFrame([(name, False, None)], "table_name string, found boolean, rows bigint")
        out = part if out is None else out.unionByName(part)
    return out


# -- models built by purpose ---------------------------------------------------
def attribution_model(spark: SparkSession, root: str) -> DataFrame:
    """Multi-touch attribution of completed orders to marketing actions."""
    from shoplens.plans.journeys import attribution_model as attribute

    lake = Lake(spark, root)
    return attribute(lake.fact_sales, lake.silver("shop_orders"), lake.silver("ga_events"),
                     lake.campaigns, lake.actions, lake.start, lake.end)


def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Churn probability per buyer at the latest month-end (MLlib)."""
    from shoplens.plans.churn import churn_prediction as predict

    lake = Lake(spark, root)
    return predict(lake.rfm_history, lake.dim_customer)


def marketing_mix_model(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's contribution to weekly sales from its adstocked spend."""
    from shoplens.plans.mix import marketing_mix_model as mmm

    lake = Lake(spark, root)
    return mmm(lake.silver("mkt_spend"), lake.actions, lake.fact_sales, lake.start, lake.end)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units per category for the next three months, with backtest errors."""
    from shoplens.plans.forecast import demand_forecast as forecast

    lake = Lake(spark, root)
    return forecast(lake.fact_sales, lake.dim_product, lake.end)


def kpi_funnel_by_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Monthly funnel stage counts by the session's traffic class."""
    from shoplens.plans.funnel import funnel_by_traffic

    lake = Lake(spark, root)
    return funnel_by_traffic(lake.silver("ga_events"), lake.start, lake.end)


def category_sales_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales of completed orders by product category and sub-category."""
    lake = Lake(spark, root)
    return _kpis().category_sales_monthly(lake.fact_sales, lake.dim_product, lake.start, lake.end)


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """Spend, attributed return and acquisition per campaign over the period."""
    lake = Lake(spark, root)
    return _kpis().campaign_performance(lake.marketing_payback, lake.dim_customer, lake.actions,
                                        lake.campaigns, lake.start, lake.end)


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer with purchase history and latest RFM segment."""
    lake = Lake(spark, root)
    return _kpis().customer_summary(lake.dim_customer, lake.fact_sales, lake.rfm_segments, lake.end)


def delivery_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Shipping and delivery lead times per month and customer state."""
    lake = Lake(spark, root)
    return _kpis().delivery_lead_times(lake.silver("shop_orders"), lake.silver("customers"),
                                       lake.start, lake.end)


def payment_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders and net amount per month and payment method."""
    lake = Lake(spark, root)
    return _kpis().payment_mix_monthly(lake.silver("shop_orders"), lake.start, lake.end)


def revenue_new_vs_returning(spark: SparkSession, root: str) -> DataFrame:
    """Monthly buyers, orders and revenue of new and returning customers."""
    lake = Lake(spark, root)
    return _kpis().revenue_new_vs_returning(lake.fact_sales, lake.start, lake.end)


def cross_sell_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Products bought together, with confidence and lift."""
    return _kpis().cross_sell_pairs(Lake(spark, root).fact_sales)


def kpi_funnel_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Monthly funnel per device, with the step that loses most visitors."""
    from shoplens.plans.funnel import funnel_by_device

    lake = Lake(spark, root)
    return funnel_by_device(lake.silver("ga_events"), lake.raw("ga_devices"), lake.start, lake.end)


# -- retention, browsing and profit --------------------------------------------
def rfm_segment_moves(spark: SparkSession, root: str) -> DataFrame:
    """Customers moving between RFM segments from month to month."""
    from shoplens.plans.retention import rfm_segment_moves as moves

    lake = Lake(spark, root)
    return moves(lake.rfm_segments, lake.start)


def repurchase_timing(spark: SparkSession, root: str) -> DataFrame:
    """How many customers have bought again so many days after a purchase."""
    from shoplens.plans.retention import repurchase_timing as timing

    return timing(Lake(spark, root).fact_sales)


def channel_customer_value(spark: SparkSession, root: str) -> DataFrame:
    """First-year value, one-time buyers and acquisition cost per channel."""
    from shoplens.plans.retention import channel_customer_value as value

    lake = Lake(spark, root)
    return value(lake.fact_sales, lake.marketing_payback, lake.actions)


def seasonal_campaign_effect(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue around each seasonal campaign, and whether its new customers return."""
    from shoplens.plans.marketing import budget_rollup as rollup
    from shoplens.plans.retention import seasonal_campaign_effect as effect

    lake = Lake(spark, root)
    return effect(lake.fact_sales, rollup(lake.silver("mkt_spend"), lake.actions, lake.campaigns), lake.start, lake.end)


def campaign_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of each seasonal campaign on days that it shared with another one."""
    from shoplens.plans.marketing import budget_rollup as rollup
    from shoplens.plans.retention import campaign_overlap as overlap

    lake = Lake(spark, root)
    return overlap(lake.fact_sales, rollup(lake.silver("mkt_spend"), lake.actions, lake.campaigns))


def cart_recovery_list(spark: SparkSession, root: str) -> DataFrame:
    """Customers who left a cart behind and haven't ordered since."""
    from shoplens.plans.browsing import cart_recovery_list as carts

    lake = Lake(spark, root)
    return carts(lake.silver("ga_events"), lake.silver("customers"), lake.silver("shop_orders"), lake.silver("products"))


def product_page_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Views and carts per product, against its sub-category's rate."""
    from shoplens.plans.browsing import product_page_conversion as conversion

    lake = Lake(spark, root)
    return conversion(lake.silver("ga_events"), lake.dim_product)


def churn_browsing_signals(spark: SparkSession, root: str) -> DataFrame:
    """Browsing of loyal customers before they stopped buying, against those who stayed."""
    import datetime as dt

    from shoplens.plans.browsing import churn_browsing_signals as signals

    lake = Lake(spark, root)
    lake.compute_once("dim_customer", "fact_sales")
    return signals(lake.rfm_segments, lake.fact_sales, lake.silver("ga_events"), dt.date(2025, 9, 30))


def net_profit_bridge(spark: SparkSession, root: str) -> DataFrame:
    """What took net profit from 2024 to 2025."""
    from shoplens.plans.profit import net_profit_bridge as bridge

    lake = Lake(spark, root)
    return bridge(lake.silver("shop_orders"), lake.silver("order_items"), lake.fact_marketing_spend)


def sales_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much of the ERP's turnover reaches the sales fact, and why the rest doesn't."""
    from shoplens.plans.profit import sales_coverage as coverage

    lake = Lake(spark, root)
    return coverage(lake.tagged("shop_orders"), lake.fact_sales)


def customer_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of each customer in 2025 as forecast at its start, beside what came true."""
    import datetime as dt

    from shoplens.plans.value import customer_value_forecast as forecast

    return forecast(Lake(spark, root).fact_sales, dt.date(2025, 1, 1))
