"""Token counts by greedy longest match, in one pass over the bytes of each word.

The vocabulary is a trie with failure links. When no piece continues with the next byte, the link
leads to the place where matching goes on, and says how many pieces are complete by then. So the
count needs neither backtracking nor the pieces themselves.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm.storage import load_model, send_model
from millrace.plans.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file: a line for each, base64 and rank."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class LongestMatchCounter:
    """Counts the pieces of a word. Every single byte is a piece, listed or not, so every word has a count."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.next: dict[int, int] = {}   # (node, byte) as node * 256 + byte
        self.link, self.popped = [-1], [0]
        ends = set()
        for piece in {*pieces, *(bytes([b]) for b in range(256))} - {b""}:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in self.next:
                    self.next[key] = len(self.link)
                    self.link.append(-1)
                    self.popped.append(0)
                node = self.next[key]
            ends.add(node)
        children: dict[int, list[tuple[int, int]]] = {}
        for key, node in self.next.items():
            children.setdefault(key >> 8, []).append((key & 255, node))
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in children.get(parent, ()):
                queue.append(node)
                if node in ends:
                    self.link[node], self.popped[node] = 0, 1
                    continue
                at, popped = self.link[parent], self.popped[parent]
                while at << 8 | byte not in self.next:
                    popped += self.popped[at]
                    at = self.link[at]
                self.link[node], self.popped[node] = self.next[at << 8 | byte], popped

    def count(self, word: bytes) -> int:
        step, link, popped = self.next, self.link, self.popped
        node = pieces = 0
        for byte in word:
            while (to := step.get(node << 8 | byte)) is None:
                pieces += popped[node]
                node = link[node]
            node = to
        while node:
            pieces += popped[node]
            node = link[node]
        return pieces


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` for every row of ``docs(doc_id, text)``.

    Words are runs of bytes without ASCII white space, each matched with one space before it, as
    vocabularies of byte pieces mark word starts. NULL and empty texts have no tokens."""
    sent = send_model(docs.sparkSession, LongestMatchCounter(pieces))  # as large as the vocabulary

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of_word = lru_cache(200_000)(load_model(sent).count)
        for frame in frames:
            words = [[b" " + w for w in t.split()] if t else [] for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_words": [len(w) for w in words],
                                "n_tokens": [sum(map(of_word, w)) for w in words]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInPandas(
        count, "doc_id long, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of the whole ``documents`` table. ``vocabulary`` is the path of a rank file, by
    default the 50,000 byte pieces in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(read_table(spark, tables_dir, "documents"), read_vocabulary(path))
