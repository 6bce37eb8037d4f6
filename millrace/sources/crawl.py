"""Crawls of a REST resource that can break off and go on later.

Every response is stored in a record on shared storage as soon as it arrives, a small file each. Before an id
is requested its task looks there, so neither a later run nor a task that is retried after dying half-way
repeats a request whose response was stored. Only a response that was under way when its task died is asked for again.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from millrace.sources.rest import Fetch

_FOLDERS = 1000  # folders that the ids are dealt to


class ResponseRecord:
    """Responses by id and attempt below ``path``, on any file system that Arrow can open."""

    def __init__(self, path: str) -> None:
        uri = re.sub("^file:/+", "/", path.replace("s3a://", "s3://", 1))
        self.files, self.root = fs.FileSystem.from_uri(uri)

    def _folder(self, id_: int) -> str:
        return f"{self.root}/{id_ % _FOLDERS:03d}/{id_}"

    def runs(self, id_: int) -> list[str]:
        """The run that stored each response of an id, by attempt."""
        found = self.files.get_file_info(fs.FileSelector(self._folder(id_), allow_not_found=True))
        names = sorted(f.base_name for f in found if f.base_name.endswith(".json"))
        return [name.removesuffix(".json").split("-")[1] for name in names]

    def read(self, id_: int, attempt: int, run: str) -> tuple[int | None, str | None, str | None]:
        with self.files.open_input_stream(f"{self._folder(id_)}/{attempt:06d}-{run}.json") as file:
            return tuple(json.loads(file.read()))

    def write(self, id_: int, attempt: int, run: str, response: tuple[int | None, str | None, str | None]) -> None:
        """Store a response under its name only once it is complete."""
        folder = self._folder(id_)
        if attempt == 1:
            self.files.create_dir(folder)
        unfinished = f"{folder}/{uuid.uuid4().hex}.part"
        with self.files.open_output_stream(unfinished) as file:
            file.write(json.dumps(response).encode())
        self.files.move(unfinished, f"{folder}/{attempt:06d}-{run}.json")


def fetch_missing(requests: DataFrame, fetch: Fetch, record: str, id_col: str = "character_id",
                  max_attempts: int | None = 5, final_statuses: tuple[int, ...] = (200, 404),
                  backoff_seconds: float = 0.0, partitions: int | None = None) -> DataFrame:
    """Request what the record at ``record`` lacks: every id until a response has a final status, its
    attempts in all runs together reach ``max_attempts`` or ``fetch`` has nothing more to return.

    One row per id: ``n_recorded`` and ``n_requested``, the responses stored before and by this run, and the last
    response, which may be a failure. An id without any response has the error ``not requested``. A repeated id is
    requested once, NULL ids are left out. Evaluating the result again reads the record and gives the same rows.
    Keep Spark's speculative execution off, as it runs two copies of a task at once."""
    src = requests.where(F.col(id_col).isNotNull()).dropDuplicates([id_col])
    src = src.repartition(partitions, id_col) if partitions else src
    final, run = set(final_statuses), uuid.uuid4().hex

    def crawl(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        responses = ResponseRecord(record)
        for batch in batches:
            out = []
            for request in batch.to_dict("records"):
                id_ = int(request[id_col])
                runs = responses.runs(id_)
                last = responses.read(id_, len(runs), runs[-1]) if runs else (None, None, "not requested")
                while last[0] not in final and (max_attempts is None or len(runs) < max_attempts):
                    response = fetch(request, len(runs) + 1)
                    if response is None:
                        break
                    runs.append(run)
                    responses.write(id_, len(runs), run, response)
                    last = response
                    if backoff_seconds and last[0] not in final:
                        time.sleep(backoff_seconds * len(runs))
                made = runs.count(run)
                out.append((id_, len(runs) - made, made, *last))
            yield pd.DataFrame(out, columns=[id_col, "n_recorded", "n_requested", "http_status", "body", "error"]).astype(
                {id_col: "int64", "n_recorded": "int32", "n_requested": "int32", "http_status": "Int32"})

    return src.mapInPandas(crawl, f"`{id_col}` bigint, n_recorded int, n_requested int, http_status int, body string, error string")
