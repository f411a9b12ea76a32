"""Read-only audits of tables as stored (before any cleaning).

Every audit returns rows of (table_name, column_name, rule, errors): one row
per violated rule with its count, or one 'approved' row when the table
passes. All row-level checks of a table are computed in a single aggregate,
so an audit is one scan per table however many rules it checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import ISO_TIMESTAMP, parse_date_text, parse_timestamp_text
from shoplens.functions.text import trim_spaces
from shoplens.operators.contract import (
    DATE, DOUBLE, LONG, STRING, TableContract, domain_values,
)
from shoplens.operators.quality import full_match

AUDIT_SCHEMA = "table_name string, column_name string, rule string, errors bigint"
_TEXT = ("string", "varchar", "char")


def _is_text(df: DataFrame, col: str) -> bool:
    return df.schema[col].dataType.typeName() in _TEXT


def report(df: DataFrame, table_name: str,
           checks: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Evaluate (column, rule, count expression) checks in one aggregate and
    return violated rules, or one approved row."""
    spark = df.sparkSession
    if not checks:
        return spark.createDataFrame([(table_name, None, "approved", 0)], AUDIT_SCHEMA)
    agg = df.agg(*[expr.cast("bigint").alias(f"_c{i}") for i, (_, _, expr) in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                              F.coalesce(F.col(f"_c{i}"), F.lit(0)).cast("bigint").alias("errors"))
                     for i, (col, rule, _) in enumerate(checks)])
    return _violations_or_approved(agg.select(F.inline(rows)), table_name)


def _violations_or_approved(rows: DataFrame, table_name: str) -> DataFrame:
    """Keep violated rules; a table without any gets one approved row. The
    input holds one row per rule of one table, so the window is tiny."""
    flagged = rows.withColumn("_bad", F.sum((F.col("errors") > 0).cast("int")).over(Window.partitionBy()))
    violated = flagged.where(F.col("errors") > 0)
    approved = flagged.where(F.col("_bad") == 0).limit(1).select(
        F.lit(None).cast("string").alias("column_name"), F.lit("approved").alias("rule"),
        F.lit(0).cast("bigint").alias("errors"), F.lit(0).alias("_bad"))
    out = violated.unionByName(approved)
    return out.select(F.lit(table_name).alias("table_name"), "column_name", "rule", "errors")


def _dup_count(df: DataFrame, cols: Sequence[str], ignore_nulls: bool) -> DataFrame:
    """Rows whose value of `cols` occurs on more than one row (all copies
    count). Counts are aggregated map-side, so a hot value is cheap."""
    src = df
    if ignore_nulls:
        for c in cols:
            src = src.where(F.col(c).isNotNull())
    return (src.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("errors")))


def _one_rule(counts: DataFrame, column: str, rule: str) -> DataFrame:
    return counts.select(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                         F.col("errors").cast("bigint").alias("errors"))


def audit_primary_key(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """Rows in duplicate groups of the (simple or composite) key; NULL keys
    form a group of their own."""
    rows = _one_rule(_dup_count(df, key, ignore_nulls=False), ", ".join(key), "primary_key")
    return _violations_or_approved(rows, table_name)


def audit_unique(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Per column: rows whose non-null value occurs more than once."""
    rows = None
    for c in cols:
        one = _one_rule(_dup_count(df, [c], ignore_nulls=True), c, "unique")
        rows = one if rows is None else rows.unionByName(one)
    return _violations_or_approved(rows, table_name)


def null_blank_checks(df: DataFrame, contract: TableContract,
                      blank_cols: Sequence[str]) -> list[tuple[str, str, Column]]:
    checks = []
    for f in contract.fields:
        if f.required:
            checks.append((f.name, "null", F.count_if(F.col(f.name).isNull())))
    for c in blank_cols:
        checks.append((c, "blank", F.count_if(F.col(c).isNotNull() & (trim_spaces(F.col(c)) == ""))))
    return checks


def type_checks(df: DataFrame, contract: TableContract) -> list[tuple[str, str, Column]]:
    """Non-null values that do not convert to their contract type. Columns
    already stored with a non-text type never fail."""
    checks = []
    for f in contract.fields:
        if f.type == STRING or f.name not in df.columns or not _is_text(df, f.name):
            continue
        c = F.col(f.name)
        if f.type == LONG:
            ok = c.try_cast("decimal(38,0)").isNotNull()
        elif f.type == DOUBLE:
            ok = c.try_cast("double").isNotNull()
        elif f.type == DATE:
            ok = parse_date_text(c).isNotNull()
        else:
            ok = c.rlike(ISO_TIMESTAMP) & parse_timestamp_text(c).isNotNull()
        checks.append((f.name, "type", F.count_if(c.isNotNull() & ~ok)))
    return checks


def numeric_checks(df: DataFrame, contract: TableContract) -> list[tuple[str, str, Column]]:
    checks = []
    for f in contract.fields:
        if f.type not in (LONG, DOUBLE) or f.name not in df.columns:
            continue
        d = F.col(f.name).try_cast("double")
        if not f.allow_zero:
            checks.append((f.name, "zero", F.count_if(d == 0)))
        if not f.allow_negative:
            checks.append((f.name, "negative", F.count_if(d < 0)))
    return checks


def pattern_checks(df: DataFrame, contract: TableContract) -> list[tuple[str, str, Column]]:
    return [(f.name, "pattern", F.count_if(F.col(f.name).isNotNull()
                                           & ~F.col(f.name).cast("string").rlike(full_match(f.pattern))))
            for f in contract.fields if f.pattern and f.name in df.columns]


def domain_checks(df: DataFrame, contract: TableContract) -> list[tuple[str, str, Column]]:
    return [(f.name, "domain", F.count_if(F.col(f.name).isNotNull()
                                          & ~F.col(f.name).cast("string").isin(*domain_values(f))))
            for f in contract.fields if f.domain and f.name in df.columns]


def audit_nulls_blanks(df: DataFrame, contract: TableContract,
                       blank_cols: Sequence[str] | None = None) -> DataFrame:
    """NULLs in required columns; blank text in required text columns."""
    if blank_cols is None:
        blank_cols = [f.name for f in contract.fields if f.required and f.type == STRING]
    return report(df, contract.name, null_blank_checks(df, contract, blank_cols))


def audit_types(df: DataFrame, contract: TableContract) -> DataFrame:
    return report(df, contract.name, type_checks(df, contract))


def audit_numeric(df: DataFrame, contract: TableContract) -> DataFrame:
    return report(df, contract.name, numeric_checks(df, contract))


def audit_regex(df: DataFrame, contract: TableContract) -> DataFrame:
    return report(df, contract.name, pattern_checks(df, contract))


def audit_domain(df: DataFrame, contract: TableContract) -> DataFrame:
    return report(df, contract.name, domain_checks(df, contract))


FK_SCHEMA = ("child_table string, child_column string, parent_table string, parent_column string, "
             "orphan_rows bigint, duplicated_parent_keys bigint")


def audit_foreign_key(child: DataFrame, child_table: str, child_col: str,
                      parent: DataFrame, parent_table: str, parent_col: str) -> DataFrame:
    """Orphan child rows (non-null values absent from the parent, repeats
    counted) and parent key values that occur on more than one row."""
    keys = parent.select(F.col(parent_col).alias("_k")).where(F.col("_k").isNotNull())
    orphans = (child.select(F.col(child_col).alias("_k")).where(F.col("_k").isNotNull())
               .join(keys.distinct(), "_k", "left_anti")
               .agg(F.count(F.lit(1))))
    dups = (keys.groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .agg(F.count(F.lit(1))))
    # Both counts are scalar subqueries of one report row.
    return child.sparkSession.range(1).select(
        F.lit(child_table).alias("child_table"), F.lit(child_col).alias("child_column"),
        F.lit(parent_table).alias("parent_table"), F.lit(parent_col).alias("parent_column"),
        orphans.scalar().cast("bigint").alias("orphan_rows"),
        dups.scalar().cast("bigint").alias("duplicated_parent_keys"))


def reconcile_order_totals(orders: DataFrame, items: DataFrame,
                           header_col: str = "gross_amount") -> DataFrame:
    """Completed orders (repeats included) whose header total differs, at
    cents, from Σ price × quantity of their lines minus the order discount;
    orders without lines are not checked."""
    lines = items.groupBy("order_id").agg(
        F.sum(F.col("price").cast("decimal(20,4)") * F.col("quantity").cast("decimal(20,0)"))
        .alias("_lines"))
    done = orders.where(F.upper(trim_spaces(F.col("order_status"))) == "COMPLETED")
    checked = done.join(lines, "order_id", "inner")
    header = F.round(F.col(header_col).cast("decimal(20,4)"), 2)
    expected = F.round(F.col("_lines") - F.col("discount").cast("decimal(20,4)"), 2)
    return checked.agg(F.count(F.lit(1)).alias("orders_checked"),
                       F.count_if(~header.eqNullSafe(expected)).alias("mismatched"))


SCHEMA_REPORT = ("table_name string, rows bigint, expected_columns int, found_columns int, "
                 "missing array<string>, extra array<string>, status string")


def audit_schema(spark: SparkSession, tables: dict[str, DataFrame | None],
                 contracts: dict[str, TableContract]) -> DataFrame:
    """Per contract table: rows, expected and found column counts, missing
    and extra names (sorted), and OK / divergent; an absent table is
    pending. Column names are compared as plain sets on the driver; the
    row counts are one aggregate per table."""
    out = None
    for name, contract in contracts.items():
        df = tables.get(name)
        expected = contract.columns
        if df is None:
            row = spark.createDataFrame(
                [(name, None, len(expected), None, sorted(expected), [], "pending")], SCHEMA_REPORT)
        else:
            found = df.columns
            missing = sorted(set(expected) - set(found))
            extra = sorted(set(found) - set(expected))
            status = "OK" if not missing and not extra else "divergent"
            row = df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.col("rows").cast("bigint"),
                F.lit(len(expected)).alias("expected_columns"), F.lit(len(found)).alias("found_columns"),
                F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing"),
                F.array(*[F.lit(e) for e in extra]).cast("array<string>").alias("extra"),
                F.lit(status).alias("status"))
        out = row if out is None else out.unionByName(row)
    return out


RULE_REPORT = "rule_name string, errors bigint, status string"


def run_sql_rules(spark: SparkSession, rules: dict[str, str]) -> DataFrame:
    """Run named business-rule queries whose first cell is an error count.

    Each rule is a Spark SQL query; only its first cell (a count) returns to
    the driver. A rule returning no row counts 0; a failing rule is reported
    as 'sql_error' with a NULL count and does not stop the others.
    """
    rows = []
    for name, sql in rules.items():
        try:
            first = spark.sql(sql).first()
            errors = 0 if first is None or first[0] is None else int(first[0])
            rows.append((name, errors, "approved" if errors == 0 else "divergent"))
        except Exception:  # a broken rule is a finding, not a crash
            rows.append((name, None, "sql_error"))
    return spark.createDataFrame(rows, RULE_REPORT)
