"""Second chance for quarantined rows that were only delivered twice.

The gate rejects every copy of a repeated key. When the copies are alike, one of
them is the row that was meant, so it can be checked again on its own.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.contract import TableContract
from shoplens.operators.quality import OK, REASON, tag_rejects


def recheck_quarantine(quarantine: DataFrame, contract: TableContract) -> DataFrame:
    """Quarantined rows with copies collapsed into one and tagged anew: the
    contract's columns, the new reason, `old_reason` and `copies`, the rows it stands
    for. A key's rows are all in quarantine or none are, so no other rows are needed.

    Text is already cleaned in quarantine. A blank that the contract refuses can't be
    told from a missing value any more, so such a contract is an error.
    """
    refusing = [f.name for f in contract.fields if not f.allow_blank]
    if refusing:
        raise ValueError(f"{contract.name}: rows can't be checked again for blanks in {refusing}")
    alike = quarantine.groupBy(*contract.columns).agg(F.min(REASON).alias("old_reason"), F.count("*").alias("copies"))
    return tag_rejects(alike, contract, keep=("old_reason", "copies"))


def replay_quarantine(spark: SparkSession, contract: TableContract, silver_path: str, quarantine_path: str) -> DataFrame:
    """Move the rows that pass after correction from quarantine to silver, leave the
    others with their new reason, and return old and new reasons with their rows.

    The corrected rows are first written beside the quarantine, and rows that silver
    already has aren't added again. So a run that was cut off can be repeated, and
    another run changes nothing.
    """
    side = f"{quarantine_path.rstrip('/')}-rechecked"
    recheck_quarantine(spark.read.parquet(quarantine_path), contract).write.mode("overwrite").parquet(side)
    checked = spark.read.parquet(side)
    recovered = checked.where(F.col(REASON) == OK).select(*contract.columns)
    recovered.join(spark.read.parquet(silver_path).select(*contract.key), list(contract.key), "left_anti").select(
        *contract.columns).write.mode("append").parquet(silver_path)
    checked.where(F.col(REASON) != OK).select(*contract.columns, REASON).write.mode("overwrite").parquet(quarantine_path)
    return checked.groupBy("old_reason", F.col(REASON).alias("new_reason")).agg(
        F.sum("copies").alias("rows_before"), F.count("*").alias("rows_after")).select(
        F.lit(contract.name).alias("table_name"), "old_reason", "new_reason", "rows_before", "rows_after")


def without_breaker(contract: TableContract) -> TableContract:
    """The contract with every share of rejected rows tolerated."""
    return replace(contract, tolerance_pct=100.0)
