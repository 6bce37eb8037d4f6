"""Toxicity scores from the nearest labelled examples.

Documents and examples are TF-IDF vectors over all words and word beginnings of the examples;
beginnings catch inflected forms. Terms weigh more the more their presence depends on the label. A
document's nearest examples by cosine vote on its score with their similarity. The search is exact:
examples lie in blocks, and the greatest weight that a common term has in a block bounds what it can
add to the cosines there, so only blocks whose bound reaches the neighbours found so far are opened.
Documents are scored a few at a time, and a block is opened once for all of them that reach it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh3_64_intdigest

from millrace.llm.ids import rows_with_ids
from millrace.llm.storage import load_model, send_model, stored
from millrace.plans.tables import read_table

EXAMPLES_PER_LABEL = 5_000  # labelled texts of either label that the scorer learns from, at most about
LEAST_SAY = 0.02            # weight of terms that tell nothing about the label
BEGINNINGS = (4, 5, 6)      # characters of the word beginnings that are terms
NEIGHBOURS = 15
PRIOR_VOTE = 1.0            # the rate of toxic labels votes like so many neighbours of cosine 1
REJECTED = 0.7
BLOCK = 32                  # examples in a block
COMMON = 1 / 10             # part of the examples that share a common term, at least
TOGETHER = 64               # documents scored together

_LETTERS = re.compile(r"[^\W\d_]+")


def _hashes(terms: list[str]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, [t.encode("utf-8", "replace") for t in terms]), np.uint64, len(terms))


def text_terms(text: str | None, terms: TermsOfWords) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of a text in ascending order and how often each occurs; ``terms`` gives those of its words."""
    ordered = np.sort(terms.of(_LETTERS.findall(text.lower()) if text else []))
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.empty(0, np.int64)
    return ordered[starts], np.diff(np.append(starts, len(ordered)))


class TermsOfWords:
    """Terms of words, which are the word itself, marked as whole, and its beginnings: as hashes or, with the
    sorted hashes of the known terms, as their places there.
    About ``size`` words are remembered, each as a row of a table."""

    def __init__(self, keys: np.ndarray | None = None, size: int = 100_000) -> None:
        self.keys, self.rows = keys, {}
        self.table = np.empty((size, 1 + len(BEGINNINGS)), np.uint64 if keys is None else np.int64)
        self.none = np.int64(-1).astype(self.table.dtype)  # fills the rows of short words

    def _remember(self, words: list[str]) -> None:
        terms = np.full((len(words), self.table.shape[1]), np.int64(-1).astype(np.uint64))
        terms[:, 0] = _hashes([w + "$" for w in words])
        sizes = np.fromiter(map(len, words), np.intp, len(words))
        for column, n in enumerate(BEGINNINGS, 1):
            terms[sizes >= n, column] = _hashes([w[:n] for w in words if len(w) >= n])
        if self.keys is not None:
            at = np.searchsorted(self.keys, terms)
            known = self.keys[np.minimum(at, len(self.keys) - 1)] == terms if len(self.keys) else np.zeros(terms.shape, bool)
            terms = np.where(known, at, -1)
        first = len(self.rows)
        self.table[first:first + len(words)] = terms
        self.rows.update(zip(words, range(first, first + len(words)), strict=True))

    def of(self, words: list[str]) -> np.ndarray:
        """The terms of all ``words``, repeated ones included."""
        rows = np.fromiter(map(self.rows.get, words, repeat(-1)), np.intp, len(words))
        missing = np.flatnonzero(rows < 0).tolist()
        if missing:
            new = {words[i] for i in missing}
            if len(self.rows) + len(new) > len(self.table):
                self.rows, new, missing = {}, set(words), range(len(words))
                if len(new) > len(self.table):
                    self.table = np.empty((len(new), self.table.shape[1]), self.table.dtype)
            self._remember(list(new))
            rows[missing] = [self.rows[words[i]] for i in missing]
        found = self.table[rows].ravel()
        return found[found != self.none]


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, in one array."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class CommonTerms(NamedTuple):
    """Terms that many examples share, with the weights of all examples and bounds on them."""

    column: np.ndarray   # of each term in ``weights``, -1 for rare terms
    weights: np.ndarray  # a row for each example, with zeros up to whole blocks
    tops: np.ndarray     # the greatest weight of each term in each block of examples


@dataclass
class ToxicityScorer:
    """Examples as an inverted index: the postings of each term follow those of the one before."""

    keys: np.ndarray       # hashes of the terms, ascending
    idf: np.ndarray
    edges: np.ndarray      # where the postings of each term start
    numbers: np.ndarray    # of the examples
    weights: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    worth: np.ndarray      # labelled rows that each example stands for
    prior: float

    def __post_init__(self) -> None:
        self.terms = TermsOfWords(self.keys)

    def arrays(self) -> tuple:
        """What a scorer is made from. Sent to tasks as it is, a worker holds it once and not also as bytes."""
        return tuple(getattr(self, f.name) for f in fields(self))

    def __reduce__(self):
        return ToxicityScorer, self.arrays()

    @cached_property
    def common(self) -> CommonTerms:
        uses = np.diff(self.edges)
        column = np.where(uses > COMMON * len(self.ids), 0, -1)
        column[column == 0] = np.arange(np.count_nonzero(column == 0))
        blocks = -(-len(self.ids) // BLOCK)
        weights = np.zeros((blocks * BLOCK, column.max(initial=-1) + 1), np.float32)
        for term in np.flatnonzero(column >= 0):  # term by term, which needs no further arrays of all postings
            postings = slice(self.edges[term], self.edges[term + 1])
            weights[self.numbers[postings], column[term]] = self.weights[postings]
        return CommonTerms(column, weights, weights.reshape(blocks, BLOCK, weights.shape[1]).max(1))

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Places of a text's known terms and their weights, of length 1 together."""
        terms, times = text_terms(text, self.terms)
        weights = (1 + np.log(times)) * self.idf[terms]
        return terms, weights / np.sqrt(weights @ weights) if len(terms) else weights

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vector the numbers and cosines of the nearest examples, best first; of equals the one
        with the smaller number.

        Rare terms have short lists and most of the weight, so they are added up first. Common terms are
        looked up only in blocks that they could still bring among the nearest."""
        common = self.common
        scores = np.zeros((len(vectors), len(common.weights)))
        shared = np.zeros((len(vectors), common.weights.shape[1]), np.float32)
        least = np.zeros((len(vectors), 1))
        for n, (terms, weights) in enumerate(vectors):
            column = common.column[terms]
            rare = column < 0
            shared[n, column[~rare]] = weights[~rare]
            starts, ends = self.edges[terms[rare]], self.edges[terms[rare] + 1]
            postings = _runs(starts, ends - starts)
            added = np.repeat(weights[rare], ends - starts) * self.weights[postings]
            scores[n] = np.bincount(self.numbers[postings], added, len(common.weights))
            leading = np.flatnonzero(scores[n] >= _last_of_best(scores[n]))[:NEIGHBOURS]
            least[n] = (scores[n, leading] + common.weights[leading] @ shared[n]).min(initial=np.inf)
        bounds = scores.reshape(len(vectors), len(common.tops), BLOCK).max(2, initial=0) + shared @ common.tops.T
        reached = bounds >= least * (1 - 1e-5)  # rounding must not hide a neighbour
        for block in np.flatnonzero(reached.any(0)):
            some, near = slice(block * BLOCK, (block + 1) * BLOCK), reached[:, block]
            if near.all():  # spares a copy of the rows
                near = slice(None)
            scores[near, some] += shared[near] @ common.weights[some].T
        return [self._best(row) for row in scores]

    @staticmethod
    def _best(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near = np.flatnonzero((scores >= _last_of_best(scores)) & (scores > 0))
        best = near[np.lexsort((near, -scores[near]))][:NEIGHBOURS]
        return best, scores[best]

    def score(self, texts: list[str | None]) -> Iterator[tuple[float, list[dict]]]:
        """The score of each text and its nearest examples."""
        for first in range(0, len(texts), TOGETHER):
            for best, cosines in self.nearest([self.vector(t) for t in texts[first:first + TOGETHER]]):
                yield (_voted(cosines, self.worth[best], self.toxic[best], self.prior) if len(best) else self.prior), [
                    {"doc_id": int(self.ids[i]), "similarity": float(c), "toxic": int(self.toxic[i])}
                    for i, c in zip(best[:3], cosines[:3], strict=True)]


def _last_of_best(scores: np.ndarray) -> float:
    """The lowest of the ``NEIGHBOURS`` highest scores."""
    return np.partition(scores, -NEIGHBOURS)[-NEIGHBOURS] if len(scores) > NEIGHBOURS else 0


def _voted(cosines: np.ndarray, worth: np.ndarray, toxic: np.ndarray, prior: float) -> float:
    """The neighbours' and the prior's vote. The prior counts as much as a usual neighbour, so that the
    number of rows that examples stand for does not sharpen the score."""
    votes, prior_vote = cosines * worth, PRIOR_VOTE * float(worth.mean())
    return (float(votes @ toxic) + prior_vote * prior) / (float(votes.sum()) + prior_vote)


def _term_weights(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Every term of the sample with its inverse document frequency, scaled by how much its presence
    tells about the label. A large-deviation bound gives the chance of such counts in a term that tells nothing."""
    def counted(found: list[np.ndarray], toxic: list[int]) -> pd.DataFrame:
        terms, place = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_inverse=True)
        label = np.repeat(np.array(toxic, float), list(map(len, found)))
        bad = np.bincount(place, label, len(terms)).astype(int)
        return pd.DataFrame({"term": terms.view(np.int64), "clean": np.bincount(place, minlength=len(terms)) - bad, "toxic": bad})

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of_word = TermsOfWords()
        for frame in frames:
            for some in range(0, len(frame), 500):
                part = frame.iloc[some:some + 500]
                yield counted([text_terms(t, of_word)[0] for t in part["text"]], part["toxic"].tolist())

    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return np.empty(0, np.uint64), np.empty(0)
    counts = (sample.select("text", "toxic").mapInPandas(count, "term long, clean long, toxic long").groupBy("term")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    keys = counts["term"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    clean, toxic = (counts[c].to_numpy().astype(float)[order] for c in ("clean", "toxic"))
    n, rate = clean + toxic, size[1] / (size[0] + size[1])
    part = lambda k, expected: k * np.log(np.maximum(k, 1) / n / expected)
    chance = np.exp(-np.maximum(0, part(toxic, rate) + part(clean, 1 - rate)))
    odds = np.log((toxic + rate) / rate) - np.log((clean + 1 - rate) / (1 - rate))
    return keys[order], (np.log((1 + size[0] + size[1]) / (1 + n)) + 1) * (LEAST_SAY + np.abs(odds) * (1 - chance))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityScorer:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    Of each label about ``EXAMPLES_PER_LABEL`` rows at most take part, chosen by a hash of the id; equal
    texts of one label count once. Each vote counts for as many labelled rows as its example stands for.
    Without examples of both labels every document gets the labels' mean, or 0."""
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int")).distinct()
    rows = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = {t: min(1.0, EXAMPLES_PER_LABEL / n) for t, n in rows.items()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = known.where(place < F.when(F.col("toxic") == 1, share.get(1, 1.0)).otherwise(share.get(0, 1.0)) * 1_000_000)
    sample = stored(rows_with_ids(docs.select("doc_id", "text"), chosen).join(chosen, "doc_id").where("text IS NOT NULL")
                    .groupBy(F.sha2("text", 256).alias("same"), "toxic")
                    .agg(F.min_by("text", "doc_id").alias("text"), F.min("doc_id").alias("doc_id")), "labelled-texts")
    keys, idf = _term_weights(sample)
    sent = send_model(docs.sparkSession, keys)

    def vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of_word = TermsOfWords(load_model(sent))
        for frame in frames:
            found = [text_terms(t, of_word) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "toxic": frame["toxic"],
                                "terms": [t.astype(np.int32) for t, _ in found], "times": [n.astype(np.int32) for _, n in found]})

    examples = (sample.select("doc_id", "text", "toxic")
                .mapInPandas(vectors, "doc_id long, toxic int, terms array<int>, times array<int>").toArrow().combine_chunks())
    return _index(examples, keys, idf, {t: 1 / s for t, s in share.items()}, rows)


def _index(examples, keys: np.ndarray, idf: np.ndarray, worth: dict[int, float], rows: dict[int, int]) -> ToxicityScorer:
    """Number the examples so that those with the same heaviest term lie together, which keeps bounds tight."""
    lists = [examples[c].combine_chunks() for c in ("terms", "times")]
    sizes = lists[0].value_lengths().to_numpy(zero_copy_only=False).astype(int)
    terms, times = (x.flatten().to_numpy(zero_copy_only=False) for x in lists)
    ids, toxic = (examples[c].to_numpy().astype(np.int64) for c in ("doc_id", "toxic"))
    filled = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[filled]
    weights = np.log(times, dtype=np.float32)  # the driver holds few arrays of this length at once
    weights += 1
    weights *= idf.astype(np.float32)[terms]
    weights /= np.repeat(np.sqrt(np.add.reduceat(weights * weights, starts, dtype=float)).astype(np.float32), sizes[filled])
    owner = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
    top = np.flatnonzero(weights == np.repeat(np.maximum.reduceat(weights, starts), sizes[filled]))
    heaviest = np.full(len(ids), -1)
    heaviest[owner[top]] = terms[top]
    used = np.lexsort((ids, heaviest))[np.count_nonzero(heaviest < 0):]
    number = np.zeros(len(ids), np.int32)
    number[used] = np.arange(len(used))
    numbers = number[owner]
    del owner, times
    order = np.lexsort((numbers, terms))
    numbers, weights = numbers[order], weights[order]
    edges = np.append(0, np.cumsum(np.bincount(terms, minlength=len(keys))))
    counts = np.array([worth[t] for t in toxic[used].tolist()], float)
    return ToxicityScorer(keys, idf, edges, numbers, weights, ids[used], toxic[used], counts, rows.get(1, 0) / max(1, sum(rows.values())))


def score_toxicity(docs: DataFrame, scorer: ToxicityScorer) -> DataFrame:
    """``(doc_id, score, neighbours)`` for every row: the score from 0 to 1 and the nearest examples as evidence.
    Texts without any word of the examples, NULL and empty ones included, get the rate of toxic labels."""
    sent = docs.sparkSession.sparkContext.broadcast(scorer.arrays())  # bounded by the numbers of examples and terms

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = ToxicityScorer(*sent.value)
        for frame in frames:
            found = list(scorer.score(frame["text"].tolist()))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": [s for s, _ in found],
                                "neighbours": [n for _, n in found]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        score, "doc_id long, score double, neighbours array<struct<doc_id:long,similarity:double,toxic:int>>")


def without_toxic(docs: DataFrame, scorer: ToxicityScorer) -> DataFrame:
    """The rows of ``docs`` that score below ``REJECTED``, decided where they are read."""
    sent = docs.sparkSession.sparkContext.broadcast(scorer.arrays())

    @F.pandas_udf("double")
    def score(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = ToxicityScorer(*sent.value)
        for texts in frames:
            yield pd.Series([score for score, _ in scorer.score(texts.tolist())], dtype=float)

    return docs.where(score("text") < REJECTED)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """The third of documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the whole ``documents`` table; the held-out third's labels are not learned from."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= REJECTED).cast("int").alias("predicted"), "neighbours")
