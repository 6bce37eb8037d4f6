"""Language identification by words, backing off to ever shorter character n-grams.

A known word scores by its log frequency in each language. An unseen word is scored by its longest
character n-grams that are known, those of five characters first and single ones last.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm.storage import load_model, send_model, stored
from millrace.plans.tables import read_table

DOCUMENTS_PER_LANGUAGE = 2_000  # texts that the model learns from, at most about
UNITS = 60_000                  # known words, and known n-grams of each length, at most: the ones with the
                                # largest share in any one language, so that rare languages keep theirs
LONGEST = 5
UNKNOWN = "und"
_REMEMBERED = 100_000           # unseen words whose scores a task keeps

_LETTERS = re.compile(r"[^\W\d_]+")


def _grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word with its ends marked; single characters have no marks."""
    marked = f"^{word}$" if size > 1 else word
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


@dataclass
class LanguageModel:
    """For each unit length, 0 for whole words, the known units' row numbers in a table of log
    frequencies with a column for each language."""

    languages: list[str]
    units: list[dict[str, int]]
    scores: list[np.ndarray]

    def unseen_word(self, word: str) -> np.ndarray:
        for size in range(LONGEST, 0, -1):
            known = [at for g in _grams(word, size) if (at := self.units[size].get(g)) is not None]
            if known:
                return self.scores[size][known].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from ``docs(doc_id, text, lang)``; rows with a NULL text or language are left out. Of each
    language about ``DOCUMENTS_PER_LANGUAGE`` rows take part, chosen by a hash of the id."""
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    rows = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(rows)
    if not languages:
        return LanguageModel([], [], [])
    share = F.create_map(*[F.lit(x) for l in languages for x in (l, min(1.0, DOCUMENTS_PER_LANGUAGE / rows[l]))])
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, Counter] = {}
        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"], strict=True):
                seen.setdefault(lang, Counter()).update(_LETTERS.findall(text.lower()))
        for lang, words in seen.items():
            units = Counter({(0, w): n for w, n in words.items()})
            for w, n in words.items():
                for size in range(1, LONGEST + 1):
                    for g in _grams(w, size):
                        units[size, g] += n
            yield pd.DataFrame({"lang": lang, "size": [s for s, _ in units], "unit": [u for _, u in units],
                                "times": list(units.values())})

    counts = stored(sample.select("text", "lang").mapInPandas(count, "lang string, size int, unit string, times long")
                    .groupBy("size", "unit", "lang").agg(F.sum("times").alias("times")), "language-units")
    totals = {(r["size"], r["lang"]): r["times"] for r in counts.groupBy("size", "lang").agg(F.sum("times").alias("times")).collect()}
    model = LanguageModel(languages, [], [])
    for size in range(LONGEST + 1):
        share = F.create_map(*[F.lit(x) for l in languages for x in (l, 1 / max(1, totals.get((size, l), 0)))])
        by = [F.coalesce(F.sum(F.when(F.col("lang") == l, F.col("times"))), F.lit(0)).alias(f"n{i}") for i, l in enumerate(languages)]
        units = (counts.where(F.col("size") == size).groupBy("unit").agg(
            F.sum("times").alias("all"), F.max(F.col("times") * share[F.col("lang")]).alias("share"), *by)
                 .where("all > 1").orderBy(F.desc("share"), "unit").limit(UNITS).toPandas())
        total = np.array([totals.get((size, l), 0) for l in languages], float)
        model.units.append({u: i for i, u in enumerate(units["unit"])})
        seen_by = units[[f"n{i}" for i in range(len(languages))]].to_numpy(float)
        model.scores.append(np.log((seen_by + 0.5) / (total + 0.5 * UNITS)).astype(np.float32))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row, from the whole text. ``score`` is the share of
    the best language in the likelihood, tempered by the length of the text. Texts without a letter, NULL ones included, are
    ``und`` with score 0, as is everything if the model knows no language; ties go to the first
    language by name."""
    sent = send_model(docs.sparkSession, model)  # bounded by UNITS and the number of languages

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model(sent)
        unseen_word = lru_cache(_REMEMBERED)(model.unseen_word)

        def one(text: str | None) -> tuple[str, float]:
            words = _LETTERS.findall(text.lower()) if text else []
            if not model.languages or not (any(map(str.isalpha, words)) or any(map(str.isalpha, text or ""))):
                return UNKNOWN, 0.0
            number = model.units[0]
            total = model.scores[0][[number[w] for w in words if w in number]].sum(axis=0, dtype=float)
            unseen = [unseen_word(w) for w in words if w not in number]
            if unseen:
                total += np.sum(unseen, axis=0, dtype=float)
            odds = np.exp((total - total.max()) / np.sqrt(max(1, len(words))))
            return model.languages[int(np.argmax(total))], float(1 / odds.sum())

        for frame in frames:
            found = [one(t) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [l for l, _ in found], "score": [s for _, s in found]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the whole ``documents`` table; a quarter of the rows is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
