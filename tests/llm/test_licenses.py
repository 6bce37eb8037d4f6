import re

from millrace.llm.licenses import FAMILIES, LICENSES, Notice, document_licenses, find_notices
from millrace.session import table_path

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

TEXTS = [
    None, "", " .. ", "CC BY", "cc by cc-by/CC BY-NC 4.0", "by cc", "all rights reserved all rights reserved",
    "ALL RIGHTS reserved, all  rights\nreserve", "This is under the GNU General Public License, version 3.",
    "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.", "general public licénse",
    "é cc by ñ" + " filler" * 30_000 + " general public license", "reserved " * 5_000, "ccby cc by", "x\U0001F600 cc by",
]


def places(text: str | None, notices) -> set:
    words = WORDS.findall((text or "").translate(LOWER))
    return {(n.label, i) for n in notices for k in [n.phrase.split()] for i in range(len(words)) if words[i:i + len(k)] == k}


def test_places_equal_a_search_at_every_word(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] * 2, "doc_id long, text string, n_words string")
    notices = [*FAMILIES, *LICENSES]
    got = find_notices(docs).collect()
    assert len(got) == 2 * len(TEXTS)
    for r in got:
        text = TEXTS[r["doc_id"]]
        assert r["n_words"] == len(WORDS.findall((text or "").translate(LOWER)))
        assert {(p["label"], p["start"]) for p in r["places"]} == places(text, notices)
        assert all(0 < p["share"] <= 1 for p in r["places"])


def test_whole_notices_score_higher_than_their_phrases(spark):
    docs = spark.createDataFrame([(1, "this mit license"), (2, "Released under the MIT License"), (3, "no notice")],
                                 "doc_id long, text string")
    best = {r["doc_id"]: max((p["share"] for p in r["places"]), default=0) for r in find_notices(docs).collect()}
    assert best[2] == 1 and 0 < best[1] < 1 and best[3] == 0


def test_own_notices_of_one_word_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a beerware b")], "doc_id long, text string")
    beer = [Notice("beer", "beerware", "the beerware license")]
    assert [[p["start"] for p in r["places"]] for r in find_notices(docs, beer).collect()] == [[1]]
    assert find_notices(docs.limit(0)).collect() == []


def test_table_job_sums_up_the_family_phrases(spark, tmp):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(table_path(tmp, "documents"))
    for r in document_licenses(spark, tmp).collect():
        base, all_ = places(TEXTS[r["doc_id"]], FAMILIES), places(TEXTS[r["doc_id"]], [*FAMILIES, *LICENSES])
        starts = [s for _, s in base]
        assert (r["n_base"], r["first_word"], r["last_word"]) == (len(base), min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted({x for x, _ in base}))
        assert r["labels"] == ",".join(sorted({x for x, _ in all_}))
        assert (r["score"] > 0) == bool(all_)
