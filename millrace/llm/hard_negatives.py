"""Mining hard negatives: rows of another label that score close to an anchor's own positives.

Vectors are scaled to whole numbers, so scores are exact and the same on every machine. Anchors and
candidates are packed into blocks; every pair of blocks is one piece of work, a product of two
integer matrices by Strassen's method. Each piece keeps only its best rows for each anchor, and
these merge into the best of all. A first pass finds the positives, whose scores set the windows in
which a second pass looks for negatives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from millrace.llm.storage import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)          # per cent of the positive's score
ANCHOR_BLOCK = 1 << 18     # numbers in a block of anchors, about
CANDIDATE_BLOCK = 1 << 22  # numbers in a block of candidates, at most about; fewer while there are fewer blocks than cores
TILE = 2_048               # candidates multiplied at once
LEAF = 32                  # matrices with a side up to this are multiplied directly
LARGEST = float(1 << 24)   # whole numbers up to this keep scores of 16,000 components within 64 bits


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices. Odd sides get a row or column of zeros."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    if m % 2 or k % 2 or n % 2:
        return strassen(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    i, j, l = m // 2, k // 2, n // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


class Best:
    """The best ``k`` candidates of each anchor so far, by score and then by the smaller id."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.anchor, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Offer a matrix of scores, a row for each anchor, of which only ``allowed`` ones count."""
        if scores.shape[1] > self.k:  # what lies below the kth best of a row cannot be among its best
            ranked = np.where(allowed, scores, np.iinfo(np.int64).min)
            allowed = allowed & (scores >= np.partition(ranked, -self.k, axis=1)[:, -self.k, None])
        row, col = np.nonzero(allowed)
        anchor, score, id_ = np.append(self.anchor, row), np.append(self.score, scores[row, col]), np.append(self.id, ids[col])
        order = np.lexsort((id_, -score, anchor))
        anchor = anchor[order]
        first = np.searchsorted(anchor, anchor)
        kept = np.arange(len(anchor)) - first < self.k
        self.anchor, self.score, self.id = anchor[kept], score[order][kept], id_[order][kept]


def scaled_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(id, label, vector)`` of the ``(vec_id, embedding, label)`` rows that can take part, with
    components floored to whole numbers after scaling. A row is left out if its id, label, vector or any
    component is NULL, or if a scaled component is not finite or beyond ``LARGEST``. Of rows with one id,
    that with the smallest label, then vector, takes part."""
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double") * scale) <= LARGEST), F.lit(False)))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & fits)
            .groupBy(F.col("vec_id").cast("long").alias("id"))
            .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))).alias("row"))
            .select("id", "row.*"))


def _blocks(rows: DataFrame, count: int, prefix: str) -> DataFrame:
    """Pack rows into about equal blocks, numbered in ``<prefix>_block``."""
    entry = F.struct(*rows.columns)
    return (rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(f"{prefix}_block"))
            .agg(F.sort_array(F.collect_list(entry)).alias(prefix)))


def _pairs(anchors: DataFrame, candidates: DataFrame, blocks: tuple[int, int]) -> DataFrame:
    """Every block of anchors with every block of candidates; each pair is dealt by itself."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = _blocks(anchors, blocks[0], "anchor").withColumn("candidate_block", every(blocks[1]))
    right = _blocks(candidates, blocks[1], "candidate").withColumn("anchor_block", every(blocks[0]))
    return left.join(right, ["anchor_block", "candidate_block"]).select("anchor", "candidate")


def _unpacked(column: pa.Array) -> tuple[pa.StructArray, np.ndarray]:
    """The rows of one packed block and their vectors as a matrix, shorter ones padded with zeros."""
    rows = column.flatten()
    vectors = rows.field("vector")
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(rows), int(sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows, matrix


def _scored(pairs: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Run ``work(anchors, candidates, tiles)`` on each pair of blocks. ``tiles`` yields the places of some
    candidates and the scores of all anchors with them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (anchors, a), (candidates, c) = (_unpacked(batch.column(x).slice(i, 1)) for x in ("anchor", "candidate"))
                width = min(a.shape[1], c.shape[1])
                tiles = ((slice(s, s + TILE), strassen(a[:, :width], c[s:s + TILE, :width].T)) for s in range(0, len(c), TILE))
                yield pa.RecordBatch.from_pandas(work(anchors, candidates, tiles), preserve_index=False)

    return pairs.mapInArrow(run, schema)


def _numbers(rows: pa.StructArray, name: str) -> np.ndarray:
    return rows.field(name).to_numpy(zero_copy_only=False)


def _find_positives(k: int) -> Callable:
    def work(anchors, candidates, tiles) -> pd.DataFrame:
        ids, labels, own, own_label = (_numbers(r, n) for r in (candidates, anchors) for n in ("id", "label"))
        best = Best(k)
        for at, scores in tiles:
            best.add(scores, (own_label[:, None] == labels[at]) & (own[:, None] != ids[at]), ids[at])
        return pd.DataFrame({"anchor_id": own[best.anchor], "positive_id": best.id, "positive_score": best.score})

    return work


def _find_negatives(k: int, window: tuple[int, int]) -> Callable:
    def work(anchors, candidates, tiles) -> pd.DataFrame:
        ids, labels, own_label = _numbers(candidates, "id"), _numbers(candidates, "label"), _numbers(anchors, "label")
        positives = anchors.field("positives")
        anchor = np.repeat(np.arange(len(anchors)), positives.value_lengths().to_numpy(zero_copy_only=False))
        positive, score = (_numbers(positives.flatten(), n) for n in ("positive_id", "positive_score"))
        low, high = (score * w for w in window)
        best = Best(k)
        for at, scores in tiles:
            of_positive = scores[anchor]
            percent = 100 * of_positive
            best.add(of_positive, (own_label[anchor, None] != labels[at]) & (low[:, None] <= percent) & (percent <= high[:, None]), ids[at])
        return pd.DataFrame({"anchor_id": _numbers(anchors, "id")[anchor[best.anchor]], "positive_id": positive[best.anchor],
                             "positive_score": score[best.anchor], "negative_id": best.id, "negative_score": best.score})

    return work


def _merged(found: DataFrame, group: list[str], role: str, k: int) -> DataFrame:
    """The best ``k`` of what the pieces of work kept, with their rank."""
    order = Window.partitionBy(*group).orderBy(F.desc(f"{role}_score"), f"{role}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: str, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW) -> DataFrame:
    """Mine ``rows(vec_id, embedding, label)`` for the rows where the SQL condition ``is_anchor`` on ``id`` holds.

    An anchor's positives are its ``positives`` best other rows of the same label. For each of them, the
    ``negatives`` best rows of other labels whose score lies within ``window`` per cent of the positive's
    are returned with their rank; fewer if there are fewer. Scores are inner products of scaled vectors
    (``scaled_vectors`` tells which rows take part), a shorter vector counting as zero beyond its end;
    ties go to the smaller id."""
    table = stored(scaled_vectors(rows), "scaled-vectors")
    anchors = table.where(is_anchor)
    total = table.agg(F.count("*").alias("rows"), F.count_if(F.expr(is_anchor)).alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    width, cores = total["width"] or 0, rows.sparkSession.sparkContext.defaultParallelism
    blocks = (max(1, math.ceil(total["anchors"] * width / ANCHOR_BLOCK)),
              max(cores, math.ceil(total["rows"] * width / CANDIDATE_BLOCK)))
    found = _scored(_pairs(anchors, table, blocks), _find_positives(positives),
                    "anchor_id long, positive_id long, positive_score long")
    chosen = (_merged(found, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("id"))
              .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    with_positives = stored(anchors.join(chosen, "id"), "anchors")
    found = _scored(_pairs(with_positives, table, blocks), _find_negatives(negatives, window),
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _merged(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
