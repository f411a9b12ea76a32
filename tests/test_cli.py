"""The command-line entry point."""

import json
import os
import tempfile

from shoplens.__main__ import job_names, main


def test_lists_jobs(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "kpi_segment_mix" in listed and "gold_build" in listed
    assert listed == job_names()


def test_writes_a_job_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "churn")
    main(["kpi_churn_retention", sf001, "--out", out])
    assert spark.read.parquet(out).count() == 24


def test_a_contract_file_changes_what_the_gate_rejects(spark):
    # Made-up categories: one blank name, one null name.
    folder = tempfile.mkdtemp(prefix="cli-test-")
    spark.createDataFrame([(1, "Toys"), (2, "  "), (3, None)], "category_id long, name string").write.parquet(f"{folder}/categories.parquet")
    rejected = {}
    for blanks in (True, False):
        contract = {"esquema": [{"tabela": "categories", "tolerancia_erros_percentual": 50, "campos": [
            {"nome": "category_id", "tipo": "INTEGER", "pk": True}, {"nome": "name", "tipo": "VARCHAR", "aceita_branco": blanks}]}]}
        with open(f"{folder}/contract.json", "w") as file:
            json.dump(contract, file)
        main(["quality_gate", folder, "--contract", f"{folder}/contract.json", "--out", f"{folder}/out-{blanks}"])
        rejected[blanks] = spark.read.parquet(f"{folder}/out-{blanks}").first().rows_quarantined
    assert rejected == {True: 0, False: 1}
