import hashlib
import random
import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import exact_dedup, ngram_join
from millrace.llm.exact_dedup import build_fuse_filter, deduplicate, probe_fuse_filter, unique_documents
from millrace.llm.ids import FILTER_BITS
from millrace.llm.ngram_join import near_duplicate_components, one_of_each_component
from millrace.llm.shingles import shingle_set

DOCS = "doc_id long, text string, n_shingles string, component_id string"


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def components_by_all_pairs(rows):
    sets = [shingles(t) for _, t in rows]
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(len(rows)):
                shared = len(sets[a] & sets[b])
                linked = rows[a][0] == rows[b][0] or shared and 100 * shared >= 80 * len(sets[a] | sets[b])
                if linked and label[b] < label[a]:
                    label[a], changed = label[b], True
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, label, strict=True))


def test_components_equal_all_pairs_comparison(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    rows, number = [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "ONE two"), (905, "Émile one")], 0
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([8, 30, 90, 200]))
        for _ in range(rng.choice([1, 2, 9])):
            words = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((number, " ".join(words) + (" " + passage if rng.random() < 0.4 else "")))
            number += 1
    rows += [rows[8], (rows[10][0], rows[-1][1])]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], DOCS)
    found = near_duplicate_components(docs)
    assert sorted(map(tuple, found.collect())) == components_by_all_pairs(rows)


def test_one_large_group_of_near_copies_is_one_component(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(200):
        words = list(base)
        words[rng.randrange(400)] = f"edit{i}"
        rows.append((i, " ".join(words), None, None))
    assert {r["component_id"] for r in near_duplicate_components(spark.createDataFrame(rows, DOCS)).collect()} == {0}


def test_a_large_batch_is_shingled_a_few_rows_at_a_time(monkeypatch):
    monkeypatch.setattr(ngram_join, "ROWS_AT_ONCE", 10)
    texts = [f"a b c d e{i}" for i in range(25)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(25), pa.int64()), pa.array(texts, pa.binary())], names=["doc_id", "text"])
    for scan in (ngram_join._leading(5, Fraction(4, 5), np.empty(0, np.uint64)),
                 ngram_join._candidate_sets(5, np.full(FILTER_BITS // 64, 2**64 - 1, np.uint64))):
        found = list(scan(iter([batch])))
        assert [b.num_rows for b in found] == [10, 10, 5]
        assert [i for b in found for i in b.column(0).to_pylist()] == list(range(25))


def test_repeated_shingles_are_counted_in_little_memory():
    # Texts of a thousand words in one batch; all share their first 20 words.
    texts = [" ".join([*(f"s{j}" for j in range(20)), *(f"{i}-{j}" for j in range(980))]).encode() for i in range(5000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(5000), pa.int64()), pa.array(texts, pa.binary())], names=["doc_id", "text"])
    tracemalloc.start()
    *documents, counts = ngram_join._profile(5)(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(b.num_rows for b in documents) == 5000 and peak < 80e6
    assert sorted(zip(counts["shingle"].to_numpy().view(np.uint64), counts["times"].to_pylist(), strict=True)) == [
        (s, 5000) for s in shingle_set(" ".join(f"s{j}" for j in range(20)).encode(), 5)]


def test_counting_repeated_shingles_takes_little_memory():
    tracemalloc.start()
    repeated = ngram_join.RepeatedShingles()
    for first in range(7, 3_000_007, 1000):
        repeated.add(np.append(np.arange(7), np.arange(first, first + 1000)).astype(np.uint64))
    shingles, times = repeated.most()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert dict(zip(shingles.tolist(), times.tolist(), strict=True)) == dict.fromkeys(range(7), 3000) and peak < 25e6


def test_near_duplicates_of_nothing_and_rows_without_ids(spark):
    assert near_duplicate_components(spark.createDataFrame([], DOCS)).count() == 0
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(None, text, None, None), (4, text, None, None), (2, text, None, None)], DOCS)
    found = {(r["doc_id"], r["component_id"]) for r in near_duplicate_components(docs).collect()}
    assert found == {(None, None), (4, 2), (2, 2)}
    kept = one_of_each_component(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["2", "None"]


@pytest.mark.parametrize("count", [0, 1, 2, 1000, 60_000, 99_000, 400_000])
def test_fuse_filter_holds_its_keys_and_few_others(count):
    keys = np.random.default_rng(count).integers(0, 2**63, 2 * count + 2000).astype(np.uint64)
    built = build_fuse_filter(keys[:count])
    assert probe_fuse_filter(*built, keys[:count]).all()
    assert probe_fuse_filter(*built, keys[count:]).mean() < 0.005


def test_exact_duplicates_across_and_within_loads(spark):
    old = [(1, "a"), (2, "a"), (3, None), (4, "only old"), (4, "only old"), (None, "b")]
    new = [(5, "a"), (0, ""), (6, "new"), (7, "new"), (8, "new "), (9, "b"), (None, "nobody")]
    schema = "doc_id long, text string"
    found = deduplicate(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert len(found) == len(old) + len(new)
    groups = {}
    for i, t in old + new:
        groups.setdefault(hashlib.sha256((t or "").encode()).digest(), []).append(i)
    for r in found:
        ids = groups[bytes(r["digest"])]
        assert r["group_size"] == len(ids)
        assert r["keep_id"] == max((i for i in ids if i is not None), default=None)
    assert sum(r["kept"] for r in found) == len(groups)
    assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])


def test_a_snapshot_of_one_full_bucket_is_built(spark):
    docs = spark.range(105_000).select(F.col("id").alias("doc_id"), (F.col("id") % 97_000).cast("string").alias("text"))
    found = deduplicate(docs.where("doc_id < 97000"), docs.where("doc_id >= 97000"))
    assert found.count() == 105_000 and found.where("kept").count() == 97_000
    assert found.where("kept AND doc_id >= 97000").count() == 8000


@pytest.mark.parametrize("known", [0, 3])
def test_a_large_batch_is_screened_in_slices(spark, monkeypatch, known):
    monkeypatch.setattr(exact_dedup, "BUCKET_TEXTS", 50)
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 1500).cast("string").alias("text"))
    old = docs.where(F.col("doc_id") < known)
    found = deduplicate(old, docs.where(F.col("doc_id") >= known))
    assert found.count() == 2000 and found.where("kept").count() == 1500
    digests = docs.select(F.unhex(F.sha2("text", 256)).alias("digest")).distinct()
    dealt, _ = exact_dedup.sliced(digests, 1)
    assert dealt.groupBy("bucket", "slice").count().agg(F.max("count")).first()[0] < 100


def test_unique_documents_keep_one_row_for_each_text(spark):
    rows = [(1, "a", "x"), (2, "a", "y"), (2, "a", "y"), (2, "other", None), (None, "a", "z"), (None, "lone", "z"),
            (3, None, "z"), (4, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    kept = unique_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.select("doc_id", "text").collect()))) == sorted(
        map(str, [(2, "a"), (2, "other"), (None, "lone"), (4, "")]))
    assert unique_documents(docs.limit(0)).count() == 0
