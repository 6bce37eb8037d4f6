"""Grouping spelling variants of words.

Two words are near when one inserted, deleted or replaced character turns one into the other. That
is so exactly when their common beginning and common end together are at least as long as the
longer word less one. One of the two then covers half of the word, so words are only held against
those with the same first or last half. Within such a group they are laid out as matrices of code
points, padded to one width, and compared tile by tile. Groups with many words are cut into parts,
and each pair of parts is a piece of work of its own.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from millrace.llm.storage import stored

LEAST_LENGTH = 6
LEAST_COUNT = 5
RATIO = 5              # a form occurs at least so many times as often as its variant
PART_WORDS = 4_096     # words of one group that are compared in one go
BATCH_WORDS = 30_000   # entries of a task's groups, about
TILE_WORDS = 64
TILE_CELLS = 1 << 20   # characters that a pair of tiles compares, at most (for words up to that length)

_LETTERS = r"[A-Za-zÀ-ÿ]"
_NEAR = "word string, n_near long, near_n long, near string"


def text_words(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``(doc_id, word)`` for each run of at least ``least_length`` Latin letters in ``docs(doc_id,
    text)``, with A-Z lower-cased. NULL and empty texts have none."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(f"{_LETTERS}{{{least_length},}}"), 0)).alias("word"))


def _keyed(counts: DataFrame) -> DataFrame:
    """Each word under its first and last half, once as the longer word of a pair (or one of two equally
    long ones) and once as the shorter one. ``size`` is the longer word's length."""
    length = F.length("word")
    halves = [F.struct((length + more).alias("size"), F.lit(last).alias("last"), part.alias("half"))
              for more in (0, 1) for half in [F.floor((length + more) / 2).cast("int")]
              for last, part in ((False, F.substring("word", F.lit(1), half)),
                                 (True, F.substring("word", half - more + 1, length)))]
    return counts.select("word", "n", F.explode(F.array(*halves)).alias("key")).select("word", "n", "key.*")


def _in_parts(keyed: DataFrame) -> DataFrame:
    """Deal the words of each large group to parts; each word goes to every pair of parts with its own."""
    key = ["size", "last", "half"]
    large = keyed.groupBy(*key).count().where(F.col("count") > PART_WORDS)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / PART_WORDS).cast("int")
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.struct(F.least("part", other).alias("a"), F.greatest("part", other).alias("b")))
    return (keyed.join(large, key, "left").withColumn("parts", parts).withColumn("part", own)
            .select(*key, "word", "n", "part", F.explode(pairs).alias("pair")).select(*key, "word", "n", "part", "pair.*"))


def _matrix(words: list[str]) -> np.ndarray:
    """Code points, a row for each word, padded with zeros."""
    width = max(map(len, words))
    points = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    return points.astype(np.uint8) if points.max() < 256 else points


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each row of ``a`` with each of ``b``; the rows differ."""
    width = min(a.shape[1], b.shape[1])
    differ = a[:, None, :width] != b[None, :, :width]
    first = differ.argmax(-1)
    return np.where(first > 0, first, np.where(differ[..., 0], 0, width))


def near_words(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``frame`` of all near pairs, each once. Its rows lie in the order of their groups."""
    size, last, part = (frame[c].to_numpy() for c in ("size", "last", "part"))
    whole = (frame["a"] == frame["b"]).to_numpy()
    group = frame.groupby(["size", "last", "half", "a", "b"], sort=False).ngroup().to_numpy()
    words, lengths = frame["word"].tolist(), frame["word"].str.len().to_numpy()
    edges = [0]
    while edges[-1] < len(words):
        rows = int(min(TILE_WORDS, max(1, math.sqrt(TILE_CELLS / size[edges[-1]]))))
        edges.append(min(len(words), edges[-1] + rows))
    tiles = [(a, b, _matrix(words[a:b]), _matrix([w[::-1] for w in words[a:b]])) for a, b in zip(edges, edges[1:])]
    left, right = [np.empty(0, int)], [np.empty(0, int)]
    for i, (a, b, heads, tails) in enumerate(tiles):
        for c, d, other_heads, other_tails in tiles[i:]:
            if group[c] > group[b - 1]:
                break
            x, y = np.arange(a, b)[:, None], np.arange(c, d)[None, :]
            begin, end = _common(heads, other_heads), _common(tails, other_tails)
            near = (begin + end >= size[x] - 1) & (group[x] == group[y]) & (x < y)
            near &= np.maximum(lengths[x], lengths[y]) == size[x]
            near &= whole[x] | (part[x] != part[y])            # two words of one part meet where it meets itself
            near &= ~last[x] | (begin < size[x] // 2)          # else they also share their first half
            found = np.nonzero(near)
            left.append(found[0] + a)
            right.append(found[1] + c)
    return np.concatenate(left), np.concatenate(right)


def _nearest(frame: pd.DataFrame) -> pd.DataFrame:
    """Each word's number of near words in these groups and the most frequent of them."""
    frame = frame.sort_values(["size", "last", "half", "a", "b"], ignore_index=True)
    left, right = near_words(frame)
    word, n = frame["word"].to_numpy(), frame["n"].to_numpy()
    pairs = pd.DataFrame({"word": word[np.append(left, right)], "near": word[np.append(right, left)],
                          "near_n": n[np.append(right, left)]})
    best = pairs.sort_values(["near_n", "near"], ascending=[False, True]).groupby("word", sort=False)
    return best.agg(n_near=("near", "size"), near_n=("near_n", "first"), near=("near", "first")).reset_index()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms(word, form)`` to the last form. Each round doubles the steps taken; counts grow by
    ``RATIO`` with every step, so chains are short and never closed."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_forms(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                   ratio: int = RATIO) -> DataFrame:
    """Group the distinct values of ``words(word)``, one row for each occurrence.

    Words with fewer than ``least_length`` characters or ``least_count`` occurrences take no part, nor
    does NULL. Returns ``word``; ``form``, its most frequent near word (of equals the first by code
    points) if that occurs at least ``ratio`` times as often, else NULL; ``root``, the end of the chain
    of forms, the word itself without one; ``n``, its occurrences; ``n_near``, its near words; and
    ``form_n``."""
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variant: ratio is 2 at least")
    counts = stored(words.where(F.length("word") >= max(2, least_length)).groupBy("word").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= least_count), "spelling-words")
    entries = stored(_in_parts(_keyed(counts)), "spelling-groups")
    batches = max(1, math.ceil(entries.count() / BATCH_WORDS))
    batch = F.pmod(F.xxhash64("size", "last", "half", "a", "b"), F.lit(batches))
    near = (entries.groupBy(batch.alias("batch")).applyInPandas(_nearest, _NEAR).groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    best_n = -F.col("best.less")
    found = stored(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(best_n >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), best_n.alias("form_n"))).alias("f"))
        .select("word", "n", "n_near", "f.form", "f.form_n"), "spelling-forms")
    return (found.join(_roots(found.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
