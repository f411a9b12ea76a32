"""The paged API reader against recorded responses on disk (no server);
the page bodies are made up for the test."""

import json
import os
import tempfile

from shoplens.sources.marketing_api_reader import register


def _record(root, endpoint, rows, size):
    pages = max(1, -(-len(rows) // size))
    os.makedirs(os.path.join(root, endpoint), exist_ok=True)
    for p in range(1, pages + 1):
        body = {"metadata": {"total_registros": len(rows), "total_paginas": pages, "pagina_atual": p,
                             "tamanho_pagina": size, "tem_proxima_pagina": p < pages},
                "data": rows[(p - 1) * size:p * size]}
        with open(os.path.join(root, endpoint, f"{p}.json"), "w", encoding="utf-8") as f:
            json.dump(body, f, ensure_ascii=False)


def test_reads_every_page_in_parallel(spark):
    root = tempfile.mkdtemp(prefix="api-pages-")
    rows = [{"date": f"2024-01-{d:02d}", "action_id": a, "spend_amount": d * 1.5,
             "clicks": None if a == 3 else d, "impressions": 10 * d}
            for d in range(1, 29) for a in (1, 2, 3)]
    _record(root, "spend", rows, size=5)
    register(spark)
    df = (spark.read.format("marketing_api").option("endpoint", "spend")
          .option("url_template", "file://" + root + "/{endpoint}/{page}.json")
          .option("page_size", "5").option("pages_per_partition", "3").load())
    assert df.rdd.getNumPartitions() == 6
    got = sorted((r.date, r.action_id, r.spend_amount, r.clicks) for r in df.collect())
    want = sorted((r["date"], r["action_id"], r["spend_amount"], r["clicks"]) for r in rows)
    assert got == want
