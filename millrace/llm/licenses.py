"""Licence notices inside documents.

A notice is known by a phrase that it must hold word for word, and by the wording around it. An
index keeps, for each phrase, its two words that the fewest documents use, with their positions. A
document's occurrences of such words give the places where a phrase could start; only places that
both words agree on are compared with the phrase. All of it is one expression over a document's
words: the documents are read where they lie and nothing is shuffled but word counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from millrace.plans.tables import read_table


class Notice(NamedTuple):
    """``phrase`` stands inside ``text``; both are lower-case words parted by single spaces."""

    label: str
    phrase: str
    text: str


# Phrases that name a licence family, whatever stands around them.
FAMILIES = [
    Notice("cc-by", "cc by", "licensed under cc by"),
    Notice("gpl", "general public license", "under the terms of the gnu general public license"),
    Notice("reserved", "all rights reserved", "copyright all rights reserved"),
]

# Wording of single licences, as their publishers ask to quote it.
LICENSES = [
    Notice("agpl-3.0", "gnu affero general public license", "under the terms of the gnu affero general public license"),
    Notice("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms",
           "redistribution and use in source and binary forms with or without modification are permitted provided that "
           "the following conditions are met"),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Notice("cc-by-nd", "cc by nd", "licensed under cc by nd 4 0"),
    Notice("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Notice("cc-by-sa", "creative commons attribution sharealike", "licensed under a creative commons attribution sharealike"),
    Notice("cc0", "cc0 1 0", "cc0 1 0 universal"),
    Notice("gpl-2.0", "gnu general public license version 2", "licensed under the gnu general public license version 2"),
    Notice("gpl-3.0", "gnu general public license version 3", "licensed under the gnu general public license version 3"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose",
           "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Notice("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license"),
    Notice("mit", "mit license", "released under the mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy",
           "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files to deal in the software without restriction"),
    Notice("mpl-2.0", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    Notice("unlicense", "free and unencumbered software released into the public domain",
           "this is free and unencumbered software released into the public domain"),
]

# All ASCII characters but letters and digits.
_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_PLACES = 1 << 40  # a place is the number of its phrase times this, plus the word that it starts at


def document_words(text: Column) -> Column:
    """Lower-case runs of ASCII letters and digits and of all characters beyond ASCII, in order; none for NULL."""
    # The Kelvin sign is the one other character whose small letter is a letter of ASCII.
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212A"), F.lit("\uFFFD")))
    return F.array_remove(F.split(lowered, _GAPS), "")


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def word_rarity(docs: DataFrame, words: Sequence[str]) -> dict[str, float]:
    """Inverse document frequency of ``words`` over all documents."""
    found = F.array_distinct(F.filter(document_words(F.col("text")), lambda w: w.isin(list(words))))
    # A NULL for each document counts them all in the same pass.
    counts = docs.select(F.explode(F.array_append(found, F.lit(None))).alias("word")).groupBy("word").count().collect()
    uses = {r["word"]: r["count"] for r in counts}
    return {w: 1 + math.log((1 + uses.get(None, 0)) / (1 + uses.get(w, 0))) for w in words}


def _rare_words(phrase: str, rarity: dict[str, float]) -> list[tuple[str, int]]:
    """The two rarest words of a phrase with their positions; the only one twice. Of equals the longer one leads."""
    words = phrase.split()
    rarest = sorted(enumerate(words), key=lambda x: (-rarity[x[1]], -len(x[1]), x[0]))
    return [(w, i) for i, w in (rarest[0], rarest[min(1, len(words) - 1)])]


def _postings(rare: list[tuple[str, int]]) -> Column:
    """One rare word of each phrase as ``(word, position, phrase number)``."""
    return F.array(*[F.struct(F.lit(word).alias("word"), F.lit(at).alias("at"), F.lit(number * _PLACES).alias("base"))
                     for number, (word, at) in enumerate(rare)])


def _wording(notice: Notice, rarity: dict[str, float]) -> Column:
    """Words of the notice with their distance from the phrase's start and their share of its weight."""
    words = notice.text.split()
    before = f" {notice.text} ".index(f" {notice.phrase} ")
    start, total = len(notice.text[:before].split()), sum(rarity[w] for w in words)
    return F.array(*[F.struct(F.lit(w).alias("word"), F.lit(i - start).alias("at"), F.lit(rarity[w] / total).alias("share"))
                     for i, w in enumerate(words)])


def find_notices(docs: DataFrame, notices: Sequence[Notice] = (*FAMILIES, *LICENSES)) -> DataFrame:
    """``(doc_id, n_words, places)`` for every row of ``docs(doc_id, text)``, repeated rows included.

    ``places`` lists each place where a notice's phrase stands: the notice's number, its ``label``,
    the word that the phrase starts at (from 0), and the ``share`` of the notice's wording, weighted
    by rarity, that stands around it. Only A-Z and a-z are alike. NULL and empty texts have no words."""
    rarity = word_rarity(docs, sorted({w for n in notices for w in n.text.split()}))
    rare = [_rare_words(n.phrase, rarity) for n in notices]
    postings = [_postings([words[nth] for words in rare]) for nth in (0, 1)]
    rarest = sorted({words[0][0] for words in rare})
    either = sorted({word for words in rare for word, _ in words})
    phrases = F.array(*[F.lit(n.phrase) for n in notices])
    lengths = F.array(*[F.lit(len(n.phrase.split())) for n in notices])
    labels = F.array(*[F.lit(n.label) for n in notices])
    wordings = F.array(*[_wording(n, rarity) for n in notices])

    def starts(words: Column, hits: Column, index: Column) -> Column:
        here = lambda i: F.filter(index, lambda p: (p["word"] == F.get(words, i)) & (i >= p["at"]))
        return F.flatten(F.transform(hits, lambda i: F.transform(here(i), lambda p: p["base"] + i - p["at"])))

    def stands(words: Column, place: Column) -> Column:
        number, start = (place / _PLACES).cast("int"), (place % _PLACES).cast("int")
        return F.array_join(F.slice(words, start + 1, F.get(lengths, number)), " ") == F.get(phrases, number)

    def described(words: Column, place: Column) -> Column:
        number, start = (place / _PLACES).cast("int"), (place % _PLACES).cast("int")
        share = F.aggregate(F.get(wordings, number), F.lit(0.0), lambda sum_, t: sum_ + F.when(
            F.get(words, start + t["at"]) == t["word"], t["share"]).otherwise(0.0))
        return F.struct(number.alias("notice"), F.get(labels, number).alias("label"), start.alias("start"),
                        F.least(F.round(share, 6), F.lit(1.0)).alias("share"))

    def places(words: Column) -> Column:
        hits = F.when(F.exists(words, lambda w: w.isin(rarest)),
                      F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(either), i)))).otherwise(F.array().cast("array<int>"))
        agreed = _bound(hits, lambda hits: F.array_intersect(*[starts(words, hits, index) for index in postings]))
        return F.transform(F.filter(agreed, lambda p: stands(words, p)), lambda p: described(words, p))

    found = _bound(document_words(F.col("text")), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), places(words).alias("places")))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of the whole ``documents`` table: the places of the family phrases, all labels,
    and as score the best share of a notice's wording (0 without any)."""
    found = find_notices(read_table(spark, tables_dir, "documents"))
    family = F.filter("places", lambda p: p["notice"] < len(FAMILIES))
    starts = F.transform("family", lambda p: p["start"].cast("long"))
    return (found.select("doc_id", "n_words", "places", family.alias("family"))
            .select("doc_id", "n_words", F.size("family").cast("long").alias("n_base"),
                    F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                    _joined(F.col("family.label")).alias("base_labels"), _joined(F.col("places.label")).alias("labels"),
                    F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score")))
