"""Fetching JSON records from a REST resource as a Spark job.

Requests run on executors, a partition of ids per task, with a bounded number of attempts per id
and an optional pause between attempts. Every outcome is returned as data: HTTP errors, timeouts
and bodies that are not JSON become rows with ``http_status`` and ``error``, never exceptions.

A task that is retried or recomputed repeats its requests, so the result should be written out
(``fetch_to_table``) before it is used more than once.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, functions as F


def fetch_schema(id_col: str) -> str:
    return f"`{id_col}` bigint, attempts int, http_status int, body string, error string"

# (status or None, body or None, error or None); None instead of the tuple: nothing more to ask.
Response = tuple[int | None, str | None, str | None] | None
Fetch = Callable[[dict[str, Any], int], Response]


def http_fetch(base_url: str, id_col: str = "character_id", timeout: float = 10.0) -> Fetch:
    """GET ``base_url + id``; the status, body text and error of one attempt."""
    def fetch(request: dict[str, Any], attempt: int) -> Response:
        url = f"{base_url}{request[id_col]}"
        try:
            try:
                with urllib.request.urlopen(url, timeout=timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", "replace"), None
            except urllib.error.HTTPError as e:
                return e.code, e.read().decode("utf-8", "replace"), f"HTTP {e.code}"
        except (OSError, http.client.HTTPException) as e:  # no answer, or one that was cut off
            return None, None, f"{type(e).__name__}: {e}"
    return fetch


def fetch_with_retries(requests: DataFrame, fetch: Fetch, id_col: str = "character_id",
                       max_attempts: int | None = 5, final_statuses: tuple[int, ...] = (200, 404),
                       backoff_seconds: float = 0.0, partitions: int | None = None) -> DataFrame:
    """Request every row of ``requests`` until a response has a final status, the attempts run
    out, or ``fetch`` has nothing more to return (``max_attempts=None``: no limit). One row per
    request: id, attempts made and the last response. ``partitions`` bounds the number of concurrent tasks (and so the request rate)."""
    src = requests.repartition(partitions) if partitions else requests
    final = set(final_statuses)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for request in pdf.to_dict("records"):
                attempts, last = 0, (None, None, "not requested")
                while max_attempts is None or attempts < max_attempts:
                    response = fetch(request, attempts + 1)
                    if response is None:
                        break
                    attempts += 1
                    last = response
                    if response[0] in final:
                        break
                    if backoff_seconds:
                        time.sleep(backoff_seconds * attempts)
                status, body, error = last
                out.append((int(request[id_col]), attempts, status, body, error))
            yield pd.DataFrame(out, columns=[id_col, "attempts", "http_status", "body", "error"]).astype(
                {id_col: "int64", "attempts": "int32", "http_status": "Int32"})

    return src.mapInPandas(run, fetch_schema(id_col))


def fetch_to_table(requests: DataFrame, fetch: Fetch, dst: str, **options) -> DataFrame:
    """Fetch once and persist the responses to Parquet at ``dst``; returns the stored rows, so
    later use never repeats a request."""
    fetch_with_retries(requests, fetch, **options).write.mode("errorifexists").parquet(dst)
    return requests.sparkSession.read.parquet(dst)


def as_records(fetched: DataFrame, schema) -> DataFrame:
    """Parse the bodies of successful responses with a declared schema."""
    return fetched.where(F.col("http_status") == 200).withColumn("record", F.from_json("body", schema))
