"""REST fetching with an injected fetch function: retries, final statuses and failures as rows."""

import os

import pytest
from pyspark.errors import PythonException
from millrace.sources.crawl import fetch_missing
from millrace.sources.rest import fetch_to_table, fetch_with_retries

# Responses made up for the test, per id and attempt.
SCRIPT = {
    1: [(200, '{"name": "A"}', None)],
    2: [(429, "slow down", "HTTP 429"), (503, "<html>", "HTTP 503"), (200, '{"name": "B"}', None)],
    3: [(404, "", "HTTP 404"), (200, "{}", None)],
    4: [(None, None, "timeout")] * 10,
    5: [(200, '{"name": "trunc', None)],
}


def scripted(request, attempt):
    responses = SCRIPT[request["character_id"]]
    return responses[attempt - 1] if attempt <= len(responses) else None


def test_retries_until_final_status_or_limit(spark):
    ids = spark.createDataFrame([(i,) for i in SCRIPT], "character_id bigint")
    got = {r.character_id: (r.attempts, r.http_status, r.error) for r in
           fetch_with_retries(ids, scripted, max_attempts=4).collect()}
    assert got == {1: (1, 200, None), 2: (3, 200, None), 3: (1, 404, "HTTP 404"), 4: (4, None, "timeout"),
                   5: (1, 200, None)}


def test_fetch_to_table_persists_once(spark, tmp):
    calls = spark.sparkContext.accumulator(0)

    def counting(request, attempt):
        calls.add(1)
        return scripted(request, attempt)

    ids = spark.createDataFrame([(1,), (2,)], "character_id bigint")
    stored = fetch_to_table(ids, counting, os.path.join(tmp, "f"), max_attempts=None)
    stored.count()
    stored.collect()
    assert calls.value == 4


def test_a_response_that_is_cut_off_becomes_data(monkeypatch):
    import http.client
    import urllib.request

    from millrace.sources.rest import http_fetch

    def cut_off(*_, **__):
        raise http.client.IncompleteRead(b"{")

    monkeypatch.setattr(urllib.request, "urlopen", cut_off)
    status, body, error = http_fetch("https://example.org/")({"character_id": 1}, 1)
    assert (status, body) == (None, None) and error.startswith("IncompleteRead")


def test_a_crawl_goes_on_where_it_broke_off(spark, tmp):
    calls = spark.sparkContext.accumulator(0)

    def counting(request, attempt):
        calls.add(1)
        return scripted(request, attempt)

    def breaking(request, attempt):
        if request["character_id"] == 2 and attempt == 3:
            raise RuntimeError("the task dies here")
        return counting(request, attempt)

    ids = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,), (None,)], "character_id bigint").coalesce(1)
    record = os.path.join(tmp, "record")
    fetch_missing(ids.where("character_id = 1"), breaking, record).collect()
    with pytest.raises(PythonException):
        fetch_missing(ids.where("character_id = 2"), breaking, record).collect()
    crawled = fetch_missing(ids, counting, record, max_attempts=4)
    calls.value = 0
    expected = {1: (1, 0, 200, None), 2: (2, 1, 200, None), 3: (0, 1, 404, "HTTP 404"), 4: (0, 4, None, "timeout")}
    for _ in range(2):  # read again, nothing is requested again
        assert {r.character_id: (r.n_recorded, r.n_requested, r.http_status, r.error) for r in crawled.collect()} == expected
        assert calls.value == 1 + 1 + 4
    again = fetch_missing(ids, counting, record, max_attempts=4)
    assert again.where("n_requested > 0").count() == 0 and calls.value == 6
