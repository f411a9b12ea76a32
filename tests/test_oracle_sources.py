"""Ingestion and export jobs against their reference SQL, at sf0.01."""

import pytest

from shoplens import jobs
from shoplens.sources import sources_sql as S
from tests.oracle import diff, rows_of_spark, rows_of_sql

CASES = [
    ("extract_since_cutoff", jobs.extract_since_cutoff, S.EXTRACT_SINCE_CUTOFF_SQL),
    ("ingest_erp_extract", jobs.ingest_erp_extract, S.INGEST_ERP_EXTRACT_SQL),
    ("ingest_manifest", jobs.ingest_manifest, S.INGEST_MANIFEST_SQL),
    ("normalize_locale", jobs.normalize_locale, S.NORMALIZE_LOCALE_SQL),
    ("ingest_marketing_api", jobs.ingest_marketing_api, S.INGEST_MARKETING_API_SQL),
    ("export_jsonl", jobs.export_jsonl, S.EXPORT_JSONL_SQL),
    ("export_relational", jobs.export_relational, S.EXPORT_RELATIONAL_SQL),
    ("sink_parquet", jobs.sink_parquet, S.SINK_PARQUET_SQL),
    ("load_contract_tables", jobs.load_contract_tables, S.LOAD_CONTRACT_TABLES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, name, job, sql):
    got = rows_of_spark(job(spark, sf001))
    want = rows_of_sql(duck001, sql)
    assert got, f"{name} returned no rows"
    problem = diff(got, want)
    assert problem is None, f"{name}: {problem}"
