import random

import numpy as np

from millrace.llm.decontamination import (
    RADIUS, ItemIndex, find_benchmark_items, similarity, simhash, weighted_shingles, without_benchmark_items,
)
from millrace.llm.mixing import SourceShare, draw_slots, mix_sources, permute, target_words


def test_hamming_blocks_find_every_fingerprint_within_the_radius():
    rng = np.random.default_rng(0)
    items = rng.integers(0, 2**63, 300).astype(np.uint64)
    prints = items[:100].copy()
    for i in range(100):
        for bit in rng.choice(64, i % (RADIUS + 4), replace=False):
            prints[i] ^= np.uint64(1) << np.uint64(bit)
    index = ItemIndex([], [], items[:0], {9: (np.arange(300), items)}, {}, {})
    expected = {(w, i) for w in range(100) for i in range(300) if (int(prints[w]) ^ int(items[i])).bit_count() <= RADIUS}
    assert set(index.within_radius(9, prints)) == expected


def test_items_inside_documents(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(2000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(15, 60)))) for i in range(30)] + [(90, "too short"), (91, None), (92, "")]
    text = lambda k: " ".join(rng.choices(words, k=k))
    docs = [(i, f"{text(200)} {items[i][1].upper()}\n{text(50)}", "x") for i in range(30)]
    docs += [(100 + i, text(300), "x") for i in range(30)]
    changed = items[3][1].split()
    docs += [(200, text(40) + " " + " ".join(["new", *changed[1:]]) + " " + text(40), "x"), (201, items[4][1], "x"),
             (202, None, "x"), (203, "", "x"), (204, "too short", "x"), (None, items[5][1], None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, similarity string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_items(table, benchmark).collect()}
    assert found == {(i, i) for i in range(30)} | {(200, 3), (201, 4), (None, 5)}
    clean = without_benchmark_items(table, benchmark)
    assert clean.columns == table.columns
    assert sorted(r["doc_id"] for r in clean.collect()) == [*range(100, 130), 202, 203, 204]
    assert without_benchmark_items(table, benchmark.limit(0)).count() == len(docs)
    assert find_benchmark_items(table.limit(0), benchmark).count() == 0


def test_fingerprints_of_equal_texts_are_equal():
    a, b = weighted_shingles(b"The quick brown fox jumps over"), weighted_shingles(b"the QUICK brown fox\njumps over")
    assert simhash(*a) == simhash(*b)
    assert similarity(dict(zip(*map(np.ndarray.tolist, a), strict=True)), dict(zip(*map(np.ndarray.tolist, b), strict=True))) == 1


def test_permutations_use_every_block_once():
    for size in (1, 2, 3, 64, 1000):
        index = np.arange(size)
        assert sorted(permute(index, np.full(size, size), np.full(size, 5))) == index.tolist()


def test_targets_share_the_excess_of_full_sources():
    words = {"a": 10, "b": 1000, None: 1000, "empty": 0}
    targets = target_words(words, {"a": 3, "b": 1, None: 2, "empty": 1}, 1.5, 2.0)
    assert targets["a"] == 20 and targets["empty"] == 0
    assert round(sum(targets.values())) == 3015
    assert round(targets[None] / targets["b"], 6) == 2


def test_slots_take_each_source_as_often_as_planned(spark):
    shares = [SourceShare("a", 100, 150, 10, 15), SourceShare("b", 0, 0, 0, 0), SourceShare(None, 30, 60, 3, 6)]
    rows = draw_slots(spark, shares, 4, 1).collect()
    times = {}
    for r in rows:
        times[r["source_no"], r["block"]] = times.get((r["source_no"], r["block"]), 0) + 1
    assert sorted(times.values()) == [1] * 5 + [2] * 8
    assert {r["shard"] for r in rows} <= set(range(4))


def test_mix_takes_whole_texts_near_the_targets(spark):
    rng = random.Random(9)
    docs = [(i, " ".join(f"{i}-{k}" for k in range(rng.choice([1, 40, 700]))), rng.choice(["a", "a", "b", None]), "x") for i in range(120)]
    docs += [docs[0], docs[0], (500, None, "a", "x"), (501, "", "lone", "x"), (None, "no id", "b", "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, block string")
    mix = mix_sources(table, block_words=16, with_text=True)
    taken = mix.pieces.collect()
    texts = {i: t.split() for i, t, *_ in docs if t}
    assert all(r["text"].split() == texts[r["doc_id"]][r["first_word"]:r["first_word"] + r["words"]] for r in taken)
    for n, share in enumerate(mix.shares):
        assert abs(sum(r["words"] for r in taken if r["source_no"] == n) - share.target) <= 32
    assert sorted(map(tuple, taken), key=str) == sorted(map(tuple, mix_sources(table, block_words=16, with_text=True).pieces.collect()), key=str)
    assert mix_sources(table.limit(0)).pieces.count() == 0
