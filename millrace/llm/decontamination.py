"""Benchmark items inside documents.

A document is read through windows as long as each benchmark item. Windows and items have 64-bit
SimHash fingerprints over their shingles, weighted by length in bytes. Fingerprints are cut into one
block more than the radius, so any two within the radius agree in some block: an index by block
finds all of them. Each is then verified by the exact weighted Jaccard similarity of its shingles.

Windows that cannot reach the similarity, since too little of them occurs in any item, get no
fingerprint; that loses nothing and leaves nearly all text at the cost of one lookup a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh3_64_intdigest

from millrace.llm.shingles import distinct_sorted, shingle_hashes
from millrace.llm.storage import load_model, send_model
from millrace.plans.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 15           # bits; nine is usual for two texts of similarity 0.8
ITEMS_AT_ONCE = 20_000  # items that one pass over the documents looks for
STARTS_AT_ONCE = 1024  # words of a document in which windows are given fingerprints together


def weighted_shingles(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and weight, the bytes of its words, of every shingle in order; none for fewer words than a shingle."""
    words = text.lower().split() if text else []
    if len(words) < SHINGLE:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = shingle_hashes(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)), SHINGLE)
    lengths = np.cumsum([0, *map(len, words)])
    return hashes, lengths[SHINGLE:] - lengths[:-SHINGLE]


def _signs(hashes: np.ndarray) -> np.ndarray:
    """Each hash as 64 values of 1 or -1."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.astype(np.int64) * 2 - 1


def _pack(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=-1, bitorder="little").view("<u8").reshape(-1)


def simhash(hashes: np.ndarray, weights: np.ndarray) -> np.uint64:
    return _pack((_signs(hashes) * weights[:, None]).sum(axis=0)[None])[0]


def _among(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in ``ordered``, which is not empty."""
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _distinct(hashes: np.ndarray, weights: np.ndarray) -> dict[int, int]:
    return dict(zip(hashes.tolist(), weights.tolist(), strict=True))


def similarity(a: dict[int, int], b: dict[int, int]) -> float:
    """Weighted Jaccard similarity of two shingle sets."""
    shared = sum(w for h, w in a.items() if h in b)
    return shared / (sum(a.values()) + sum(b.values()) - shared) if a or b else 0.0


@dataclass
class ItemIndex:
    """Items by length in shingles: their numbers in ``ids`` and fingerprints, their shingles, and the
    weight of the lightest; ``known`` has the shingles of all."""

    ids: list[int]
    sets: list[dict[int, int]]
    known: np.ndarray
    lengths: dict[int, tuple[np.ndarray, np.ndarray]]
    shingles: dict[int, np.ndarray]
    least: dict[int, int]

    @classmethod
    def build(cls, items: list[tuple[int, bytes]]) -> ItemIndex:
        shingled = [(i, *weighted_shingles(t)) for i, t in items]
        shingled = [(i, h, w) for i, h, w in shingled if len(h)]
        by_length: dict[int, list[int]] = {}
        for n, (_, hashes, _) in enumerate(shingled):
            by_length.setdefault(len(hashes), []).append(n)
        prints = np.array([simhash(h, w) for _, h, w in shingled], np.uint64)
        sets = [_distinct(h, w) for _, h, w in shingled]
        of_length = {k: distinct_sorted(np.concatenate([shingled[n][1] for n in v])) for k, v in by_length.items()}
        return cls([i for i, _, _ in shingled], sets,
                   distinct_sorted(np.concatenate([np.empty(0, np.uint64), *of_length.values()])),
                   {k: (np.array(v), prints[v]) for k, v in by_length.items()}, of_length,
                   {k: min(sum(sets[n].values()) for n in v) for k, v in by_length.items()})

    def within_radius(self, length: int, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """Window and item numbers whose fingerprints differ in at most ``RADIUS`` bits."""
        numbers, items = self.lengths[length]
        edges = np.linspace(0, 64, RADIUS + 2).astype(int)
        found = set()
        for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            mask = np.uint64((1 << high - low) - 1)
            value = (items >> np.uint64(low)) & mask
            order = np.argsort(value, kind="stable")
            wanted = (prints >> np.uint64(low)) & mask
            first, last = (np.searchsorted(value[order], wanted, side=s) for s in ("left", "right"))
            window = np.repeat(np.arange(len(prints)), last - first)
            within = np.arange(len(window)) - np.repeat(np.cumsum(last - first) - (last - first), last - first)
            item = order[np.repeat(first, last - first) + within]
            near = np.bitwise_count(prints[window] ^ items[item]) <= RADIUS
            found.update(zip(window[near].tolist(), numbers[item[near]].tolist(), strict=True))
        return iter(sorted(found))

    def _near(self, length: int, size: int, starts: np.ndarray, hashes: np.ndarray,
              weights: np.ndarray) -> Iterator[tuple[int, int]]:
        """First shingle of each window of ``size`` shingles at ``starts``, with an item near it."""
        if not len(starts):
            return
        low, high = starts[0], starts[-1] + size
        signed = _signs(hashes[low:high]) * weights[low:high, None]
        sums = np.concatenate([np.zeros((1, 64), np.int64), np.cumsum(signed, axis=0)])
        for window, item in self.within_radius(length, _pack(sums[starts - low + size] - sums[starts - low])):
            yield int(starts[window]), item

    def find(self, text: bytes | None) -> dict[int, tuple[float, int, int]]:
        """For each item that the text holds: the best similarity, and the window's first word and words."""
        hashes, weights = weighted_shingles(text)
        best: dict[int, tuple[float, int, int]] = {}
        if not len(hashes) or not len(self.known):
            return best
        hits = np.flatnonzero(_among(self.known, hashes))
        if not len(hits):
            return best
        for length, shingles in self.shingles.items():
            size = min(length, len(hashes))
            # What a window shares with an item weighs at most what it has of the shingles of all items as long.
            own = hits[_among(shingles, hashes[hits])]
            if weights[own].sum() < SIMILARITY * self.least[length] - 1e-6:
                continue
            shared = np.zeros(len(hashes) + 1, np.int64)
            shared[own + 1] = weights[own]
            shared = np.cumsum(shared)
            starts = np.flatnonzero(shared[size:] - shared[:-size] >= SIMILARITY * self.least[length] - 1e-6)
            for some in np.split(starts, np.flatnonzero(np.diff(starts // STARTS_AT_ONCE)) + 1):
                for window, item in self._near(length, size, some, hashes, weights):
                    own = _distinct(hashes[window:window + size], weights[window:window + size])
                    score = similarity(own, self.sets[item])
                    if score >= SIMILARITY and score > best.get(item, (0.0,))[0]:
                        best[item] = score, window, size + SHINGLE - 1
        return best


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, similarity, first_word, words)`` for each document and item it holds.

    ``docs(doc_id, text)``, ``benchmark(item_id, text)``. Items are looked for ``ITEMS_AT_ONCE`` at a time,
    so what a task holds is bounded for any benchmark. Items and texts of fewer words than a shingle
    match nothing; NULL texts are empty. Repeated rows give repeated results."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = None
    for sent in _item_indexes(benchmark):
        def search(frames: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            index = load_model(sent)
            for frame in frames:
                rows = [(doc_id, index.ids[item], *match) for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True)
                        for item, match in index.find(text).items()]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity", "first_word", "words"])

        matches = texts.mapInPandas(search, "doc_id long, item_id long, similarity double, first_word long, words long")
        found = matches if found is None else found.unionByName(matches)
    return found


def _item_indexes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """An index sent to all tasks for each part of the benchmark."""
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
             .where("text IS NOT NULL"))
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield send_model(benchmark.sparkSession, ItemIndex.build([(r["item_id"], bytes(r["text"])) for r in own]))


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, decided where they are read."""
    for sent in _item_indexes(benchmark):
        docs = docs.where(_holds_none(sent)(F.col("text").cast("binary")))
    return docs


def _holds_none(sent: Broadcast):
    @F.pandas_udf("boolean")
    def clean(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = load_model(sent)
        for texts in frames:
            yield pd.Series([not index.find(t) for t in texts], dtype=bool)

    return clean


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the whole ``documents`` table."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
