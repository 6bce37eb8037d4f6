"""Mixing sources to target weights by whole blocks of words.

The documents of each source are laid end to end, in a pseudorandom order, and cut into blocks of a
fixed number of words. A source's target gives its number of draws. A multinomial deals these draws
to the output shards, and each draw, a slot, is mapped to a block by a pseudorandom permutation of
the source's block numbers: one pass over the permutation uses every block once before any repeats.
Slots and blocks meet in a join by block number, in which no key has more than a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from millrace.llm.storage import stored
from millrace.plans.tables import read_table

SPACE = " \t\n\x0b\x0c\r"
WORD = rf"[^{SPACE}]+"
RUN = 5_000  # documents of a source that one task puts in order, about


@dataclass(frozen=True)
class SourceShare:
    """One source of a mix: its words, the words it should give, its blocks and its draws."""

    source: str | None
    words: int
    target: float
    blocks: int
    draws: int


@dataclass(frozen=True)
class Mix:
    """``pieces``: the runs of words that each slot takes, as ``(source_no, block, shard, slot, doc_id,
    source, start, first_word, words)`` and, if asked for, their ``text``. ``layout``: ``(source_no, doc_id,
    source, size, start)`` for every document. ``shares``: the sources, by number."""

    pieces: DataFrame
    layout: DataFrame
    shares: list[SourceShare]


def target_words(words: dict[str | None, int], weights: dict[str | None, float], share: float,
                 most: float) -> dict[str | None, float]:
    """Split ``share`` times all words by weight; no source gives more than ``most`` times its own,
    and the excess is shared again by weight among the others until none is above."""
    left, open_ = share * sum(words.values()), {s for s in words if words[s]}
    target = {s: 0.0 for s in words}
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > most * words[s]}
        if not full:
            return target | {s: left * weights[s] / total for s in open_}
        for s in full:
            target[s] = most * words[s]
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def cycled_weights(sources: list[str | None], cycle: tuple[float, ...] = (3, 1, 2)) -> dict[str | None, float]:
    """Weights that repeat ``cycle`` over the sources by code point, NULL last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def lay_out(docs: DataFrame, runs: int) -> DataFrame:
    """Add ``start``, the place of each document's first word in its source, to
    ``docs(source_no, doc_id, size, place, ...)``. Runs of documents are put in order on their own and
    then placed one after the other, so no source is ordered by one task."""
    docs = docs.withColumn("run", F.pmod("place", F.lit(runs)))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    within = F.sum("size").over(before.partitionBy("source_no", "run").orderBy("place", "doc_id"))
    base = F.sum("all").over(before.partitionBy("source_no").orderBy("run"))
    bases = (docs.groupBy("source_no", "run").agg(F.sum("size").alias("all"))
             .select("source_no", "run", F.coalesce(base, F.lit(0)).alias("base")))
    return (docs.withColumn("within", F.coalesce(within, F.lit(0))).join(bases, ["source_no", "run"])
            .withColumn("start", F.col("base") + F.col("within")).drop("base", "within", "run"))


def plan_shares(sized: DataFrame, block_words: int, share: float, most: float) -> list[SourceShare]:
    """One entry for each source; the number of sources is the only size that reaches the driver."""
    words = {r["source"]: r["words"] for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = target_words(words, cycled_weights(list(words)), share, most)
    out = []
    for source in sorted(words, key=lambda s: (s is None, s or "")):
        blocks = -(-words[source] // block_words)
        draws = min(round(targets[source] * blocks / words[source]), int(most * blocks)) if blocks else 0
        out.append(SourceShare(source, words[source], targets[source], blocks, draws))
    return out


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Place of each ``index`` in a pseudorandom permutation of ``range(size)`` chosen by ``key``: a
    four-round Feistel network on the next even number of bits, repeated while outside the range."""
    bits = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << bits) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        x, b, m, k = out[todo], bits[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = x >> b, x & m
        for turn in range(4):
            mixed = (right + k * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(32)) & m
        out[todo] = (left << b) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def draw_slots(spark: SparkSession, shares: list[SourceShare], shards: int, seed: int) -> DataFrame:
    """``(shard, slot, source_no, block)``: which block each slot of the mix takes."""
    rng = np.random.default_rng(seed)
    dealt = np.array([rng.multinomial(s.draws, np.full(shards, 1 / shards)) for s in shares], np.int64).reshape(-1, shards)
    source_ends = np.cumsum([s.draws for s in shares])
    shard_ends = np.cumsum(dealt, axis=1)
    blocks = np.array([max(1, s.blocks) for s in shares], np.int64)

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            slot = frame["id"].to_numpy()
            source = np.searchsorted(source_ends, slot, side="right")
            draw = slot - np.append(0, source_ends)[source]
            shard = np.zeros(len(slot), np.int64)
            for s in np.unique(source):
                shard[source == s] = np.searchsorted(shard_ends[s], draw[source == s], side="right")
            passes, index = np.divmod(draw, blocks[source])
            key = (seed * 1_000_003 + source) * 1_000_003 + passes
            yield pd.DataFrame({"shard": shard, "slot": slot, "source_no": source.astype(np.int64),
                                "block": permute(index, blocks[source], key)})

    total = int(source_ends[-1]) if len(source_ends) else 0
    return spark.range(total).mapInPandas(assign, "shard long, slot long, source_no long, block long")


def _numbered(rows: DataFrame, shares: list[SourceShare]) -> DataFrame:
    """Add each source's number in ``shares``."""
    table = rows.sparkSession.createDataFrame([(i, s.source) for i, s in enumerate(shares)], "source_no long, s string")
    return rows.join(F.broadcast(table), F.expr("source <=> s")).drop("s")


def _cut(laid: DataFrame, block_words: int) -> DataFrame:
    """One row for each block that a document has words in: its first one there, from 0, and how many."""
    end = F.col("start") + F.col("size")
    blocks = F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))
    first = F.greatest(F.col("block") * block_words, F.col("start"))
    return (laid.where("size > 0").withColumn("block", F.explode(blocks))
            .withColumns({"first_word": first - F.col("start"),
                          "words": F.least((F.col("block") + 1) * block_words, end) - first}))


def word_count(text: str) -> Column:
    """Number of words: each one, with the space after it, becomes one letter. This builds no list of them."""
    letters = F.regexp_replace(F.btrim(text, F.lit(SPACE)), rf"[^{SPACE}]++[{SPACE}]*+", "w")
    return F.coalesce(F.length(letters), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, block_words: int = 128, share: float = 1.5, most: float = 2.0, shards: int = 64,
                seed: int = 1, with_text: bool = False) -> Mix:
    """Mix ``docs(doc_id, text, source)`` to ``share`` times its words.

    The same rows and ``seed`` give the same mix. Sources weigh 3, 1, 2 in turn by code point, NULL
    being a source of its own, last. Documents without words take no part; repeated rows are
    documents of their own. Nothing is taken more than ``most`` times (a whole number of times, if a
    source reaches that). ``with_text`` adds the words of each piece, joined by one space."""
    keyed = docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("doc_id", "text").alias("place"),
                        *(["text"] if with_text else []))
    sized = stored(keyed.drop("text"), "document-sizes")
    runs = sized.count() // RUN + 1
    shares = plan_shares(sized, block_words, share, most)
    layout = stored(lay_out(_numbered(sized, shares), runs).drop("place"), "document-layout")
    columns = ["source_no", "block", "doc_id", "source", "start", "first_word", "words"]
    if with_text:
        words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
        cut = _cut(lay_out(_numbered(keyed, shares), runs).withColumn("all", words).drop("text"), block_words)
        some = F.slice("all", F.col("first_word").cast("int") + 1, F.col("words").cast("int"))
        pieces = cut.select(*columns, F.array_join(some, " ").alias("text"))
    else:
        pieces = _cut(layout, block_words).select(columns)
    return Mix(draw_slots(docs.sparkSession, shares, shards, seed).join(pieces, ["source_no", "block"]), layout, shares)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of the whole ``documents`` table takes of each document."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    taken = (mix.pieces.groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
             .withColumn("filled", F.lit(True)))
    sources = spark.createDataFrame([(i, s.words, float(s.target)) for i, s in enumerate(mix.shares)],
                                    "source_no long, source_size long, target double")
    return (mix.layout.withColumn("filled", F.col("size") > 0).join(taken, ["source_no", "start", "filled"], "left")
            .join(F.broadcast(sources), "source_no")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
