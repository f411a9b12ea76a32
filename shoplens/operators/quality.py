"""The quality gate: bronze → silver plus quarantine, per the data contract.

`clean_to_contract` projects a raw table onto its contract columns (trimmed
text, empty as NULL, casts that yield NULL on failure). `tag_rejects` labels
every cleaned row with its first failing rule. `run_gate` routes the rows:
OK rows to silver (only when the table passes its tolerance), the others to
the quarantine with their reason; it returns the table's quality-log row.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.dates import parse_date_text, parse_timestamp_text
from shoplens.functions.text import clean_text, trim_spaces
from shoplens.operators.contract import (
    BOOLEAN, DATE, DOUBLE, LONG, STRING, TIMESTAMP, Field, TableContract, domain_values,
)

REASON = "reject_reason"
OK = "OK"
_SPARK_TYPES = {LONG: "bigint", DOUBLE: "double", STRING: "string", DATE: "date",
                TIMESTAMP: "timestamp_ntz", BOOLEAN: "boolean"}
_TEXT_TYPES = (T.StringType, T.VarcharType, T.CharType)


def spark_type(name: str) -> str:
    return _SPARK_TYPES[name]


def full_match(pattern: str) -> str:
    """Make a pattern's final '$' match only at the very end of the text."""
    return pattern[:-1] + r"\z" if pattern.endswith("$") and not pattern.endswith(r"\$") else pattern


def cast_to_contract(col: Column, source_type: T.DataType, target: str) -> Column:
    """Clean one column towards its contract type; failures become NULL.

    Text is trimmed (Unicode spaces too) and blank text becomes NULL before
    any conversion. Integers go through decimal(38,0), so '1.0' reads as 1.
    Columns already of a numeric or date type are converted directly.
    """
    is_text = isinstance(source_type, _TEXT_TYPES)
    if target == STRING:
        return clean_text(col)
    if not is_text:
        if target == TIMESTAMP and isinstance(source_type, (T.TimestampType, T.DateType)):
            return col.try_cast("timestamp_ntz")
        return col.try_cast(spark_type(target))
    text = clean_text(col)
    if target == LONG:
        return text.try_cast("decimal(38,0)").try_cast("bigint")
    if target == DOUBLE:
        return text.try_cast("double")
    if target == DATE:
        return parse_date_text(text)
    if target == TIMESTAMP:
        return parse_timestamp_text(text)
    if target == BOOLEAN:
        return text.try_cast("boolean")
    raise ValueError(f"unknown contract type {target!r}")


def clean_to_contract(df: DataFrame, contract: TableContract,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Project onto the contract's columns, in contract order, cleaned;
    `keep` names extra columns (such as lineage) carried through as they are."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in contract.fields:
        if f.name in types:
            c = cast_to_contract(F.col(f.name), types[f.name], f.type)
        else:
            c = F.lit(None)
        cols.append(c.cast(spark_type(f.type)).alias(f.name))
    return df.select(*cols, *[F.col(k) for k in keep])


def _blank_flag(f: Field) -> str:
    return f"_blank_{f.name}"


def _field_rules(f: Field) -> list[tuple[Column, str]]:
    c = F.col(f.name)
    rules: list[tuple[Column, str]] = []
    if f.required:
        rules.append((c.isNull(), f"required:{f.name}"))
    if not f.allow_blank and f.type == STRING:
        rules.append((F.col(_blank_flag(f)), f"blank:{f.name}"))
    if f.type in (LONG, DOUBLE):
        if not f.allow_zero:
            rules.append((c == 0, f"zero:{f.name}"))
        if not f.allow_negative:
            rules.append((c < 0, f"negative:{f.name}"))
    if f.domain is not None:
        rules.append((c.isNotNull() & ~c.isin(*domain_values(f)), f"domain:{f.name}"))
    if f.pattern is not None:
        rules.append((c.isNotNull() & ~c.rlike(full_match(f.pattern)), f"pattern:{f.name}"))
    return rules


def duplicate_key_flag(df: DataFrame, key: tuple[str, ...], flag: str = "_dup_key") -> DataFrame:
    """Flag every row whose key value occurs on more than one row (NULLs
    group together). The per-key counts are aggregated map-side first, so a
    hot key costs one partial count per task; only keys seen twice are
    joined back. Adaptive execution broadcasts them when they are few, and
    splits hot keys when they are not."""
    renamed = [f"_key{i}" for i in range(len(key))]
    dups = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("_key_rows"))
            .where(F.col("_key_rows") > 1)
            .select(*[F.col(k).alias(r) for k, r in zip(key, renamed)])
            .withColumn(flag, F.lit(True)))
    cond = None
    for k, r in zip(key, renamed):
        term = F.col(k).eqNullSafe(F.col(r))
        cond = term if cond is None else cond & term
    joined = df.join(dups, cond, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop(*renamed)


def tag_rejects(cleaned: DataFrame, contract: TableContract, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add `reject_reason`: the first failing rule, else 'OK'.

    Order: a duplicated primary key (every copy is rejected), then column by
    column in contract order: required, blank, zero, negative, domain, pattern.
    NULL passes every rule but `required`. Cleaning turns blank text into NULL,
    so for columns that refuse blanks `cleaned` has flags, set by `tag_table`.
    """
    df = cleaned
    reason = None
    if contract.key:
        df = duplicate_key_flag(df, contract.key)
        reason = F.when(F.col("_dup_key"), F.lit("duplicate_key"))
    for f in contract.fields:
        for cond, label in _field_rules(f):
            reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    reason = F.lit(OK) if reason is None else reason.otherwise(F.lit(OK))
    return df.select(*[F.col(c) for c in contract.columns], *[F.col(k) for k in keep],
                     reason.alias(REASON))


def tag_table(raw: DataFrame, contract: TableContract, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean and tag a raw table: one row per input row, repeats kept."""
    flags = {_blank_flag(f): F.coalesce(trim_spaces(F.col(f.name)) == "", F.lit(False)) if f.name in raw.columns else F.lit(False)
             for f in contract.fields if not f.allow_blank and f.type == STRING}
    flagged = raw.withColumns(flags) if flags else raw
    return tag_rejects(clean_to_contract(flagged, contract, (*keep, *flags)), contract, keep)


def silver_rows(tagged: DataFrame) -> DataFrame:
    """Rows that passed every rule, without the reason column."""
    return tagged.where(F.col(REASON) == OK).drop(REASON)


QUALITY_LOG_SCHEMA = ("table_name string, rows_read bigint, rows_kept bigint, "
                      "rows_quarantined bigint, reject_pct double, status string")


def quality_summary(tagged: DataFrame, table_name: str, tolerance_pct: float) -> DataFrame:
    """One quality-log row: rows read, kept, quarantined, rate and status.

    The table is critical when the rejected share is strictly above its
    tolerance (compared exactly, before rounding), has warnings when any row
    was quarantined, and is clean otherwise. An empty table has rate 0.
    """
    agg = tagged.agg(F.count(F.lit(1)).alias("rows_read"),
                     F.count_if(F.col(REASON) == OK).alias("rows_kept"))
    read, kept = F.col("rows_read"), F.col("rows_kept")
    bad = read - kept
    tol = F.lit(str(tolerance_pct)).cast("decimal(12,6)")
    critical = (bad * 100).cast("decimal(38,6)") > tol * read
    return agg.select(
        F.lit(table_name).alias("table_name"),
        read.alias("rows_read"),
        kept.alias("rows_kept"),
        bad.alias("rows_quarantined"),
        F.when(read == 0, F.lit(0.0))
        .otherwise(F.round(bad * 100.0 / read, 2)).alias("reject_pct"),
        F.when(critical, "critical").when(bad > 0, "warnings").otherwise("clean").alias("status"),
    )


@dataclass
class GateResult:
    table_name: str
    rows_read: int
    rows_kept: int
    rows_quarantined: int
    reject_pct: float
    status: str

    @property
    def passed(self) -> bool:
        return self.status != "critical"


def run_gate(tagged: DataFrame, contract: TableContract, silver_path: str,
             quarantine_path: str, rows_read: int | None = None) -> GateResult:
    """Route tagged rows: the quarantine is always overwritten; silver is
    overwritten only when the table passes, so a failed load never replaces
    the last good silver table.

    The quarantine is written first and counted from its files; with the
    input's row count (`rows_read`, cheap on Parquet) that decides the
    verdict before silver is written. The tagged table is scanned twice and
    never copied whole.
    """
    spark = tagged.sparkSession
    tagged.where(F.col(REASON) != OK).write.mode("overwrite").parquet(quarantine_path)
    bad = spark.read.parquet(quarantine_path).count()
    read = tagged.count() if rows_read is None else rows_read
    critical = bad * 100 > contract.tolerance_pct * read
    status = "critical" if critical else ("warnings" if bad > 0 else "clean")
    pct = 0.0 if read == 0 else float((Decimal(bad * 100) / Decimal(read)).quantize(
        Decimal("0.01"), rounding=ROUND_HALF_UP))
    result = GateResult(contract.name, read, read - bad, bad, pct, status)
    if result.passed:
        silver_rows(tagged).write.mode("overwrite").parquet(silver_path)
    return result


def run_quality_gate(tables: dict[str, DataFrame], contracts: dict[str, TableContract],
                     silver_root: str, quarantine_root: str, log_path: str | None,
                     run_id: str, parallelism: int = 4) -> list[GateResult]:
    """Gate every table: publish silver on a pass, always publish the
    quarantine, and append one row per table to the quality log, if there is one. A critical
    table does not stop the others. Tables are independent, so their jobs
    are submitted concurrently."""
    from concurrent.futures import ThreadPoolExecutor

    def gate(name: str) -> GateResult:
        contract = contracts[name]
        tagged = tag_table(tables[name], contract)
        return run_gate(tagged, contract, f"{silver_root.rstrip('/')}/{name}",
                        f"{quarantine_root.rstrip('/')}/{name}", rows_read=tables[name].count())

    names = [n for n in contracts if n in tables]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(gate, names))
    if results and log_path is not None:
        spark = next(iter(tables.values())).sparkSession
        rows = [(run_id, r.table_name, r.rows_read, r.rows_kept, r.rows_quarantined,
                 float(r.reject_pct), r.status) for r in results]
        spark.createDataFrame(rows, "run_id string, " + QUALITY_LOG_SCHEMA).write.mode(
            "append").parquet(log_path)
    return results
