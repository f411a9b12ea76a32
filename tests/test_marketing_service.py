"""Page-by-page reads of the marketing API. Replies, address and token are made up."""

import json
import urllib.request

import pytest

from shoplens import jobs
from shoplens.sources import marketing_service as service
from shoplens.sources.sources_sql import LIVE_MARKETING_API_SQL
from tests.oracle import diff, rows_of_spark, rows_of_sql


def reply(more, *rows):
    return json.dumps({"metadata": {"tem_proxima_pagina": more}, "data": list(rows)})


def test_matches_reference_sql(spark, sf001, duck001):
    got = rows_of_spark(jobs.live_marketing_api(spark, sf001))
    assert diff(got, rows_of_sql(duck001, LIVE_MARKETING_API_SQL)) is None


@pytest.mark.parametrize("bad", [(500, reply(True)), (200, "{"), (200, None), (200, "[]"), (200, '{"metadata": {"tem_proxima_pagina": 1}, "data": []}'),
                                 (200, '{"metadata": {"tem_proxima_pagina": false}}'), (None, None)])
def test_a_read_stops_at_the_first_bad_reply(bad):
    asked = []

    def ask(page):
        asked.append(page)
        return bad if page == 3 else (200, reply(True))

    pages = list(service.follow_pages(ask))
    assert asked == [1, 2, 3]
    assert [error is None for _, _, error in pages] == [True, True, False]
    assert pages[-1][2].startswith("page 3: ")


def test_requests_carry_the_token_and_a_time_limit(monkeypatch):
    seen = []

    def refuse(request, timeout):
        seen.append((request.full_url, request.get_header("Authorization"), timeout))
        raise TimeoutError

    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    assert service.ask_service("http://shop.example/", "abc", "spend", 2) == (None, None)
    assert seen == [("http://shop.example/spend?page=2&size=50", "Bearer abc", 10)]


def test_complete_reads_reach_bronze_and_failed_ones_do_not(spark, tmp_path, caplog):
    replies = {"campaigns?page=1&size=50": reply(True, {"campaign_id": 1, "name": "Ação", "budget": 5.5}),
               "campaigns?page=2&size=50": reply(False, {"campaign_id": 2, "budget": 1.0}, {"campaign_id": 2, "budget": 1.0}),
               "actions?page=1&size=50": reply(False), "spend?page=1&size=50": reply(True, {"action_id": 1, "spend_amount": 2.0})}
    (tmp_path / "api").mkdir()
    for name, body in replies.items():
        (tmp_path / "api" / name).write_text(body, encoding="utf-8")
    found = service.land_reads(service.read_service(spark, f"file://{tmp_path}/api", "abc"), str(tmp_path / "bronze"))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        ("actions", "success", 1, 0, 0.0), ("campaigns", "success", 2, 3, 7.5), ("spend", "error", None, None, None)]
    assert "spend: page 2: no answer" in caplog.text
    assert sorted(r.campaign_id for r in spark.read.parquet(str(tmp_path / "bronze" / "mkt_campaigns")).collect()) == [1, 2, 2]
    assert not list((tmp_path / "bronze").glob("mkt_spend/recording=*"))
