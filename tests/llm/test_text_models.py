import math
import os
import pickle
import random
import tracemalloc
from collections import Counter

import numpy as np

from millrace.llm import toxicity
from millrace.llm.language import fit_language_model, identify_languages
from millrace.llm.token_counts import LongestMatchCounter, count_tokens
from millrace.llm.toxicity import NEIGHBOURS, ToxicityScorer, fit_toxicity, score_toxicity, without_toxic

DOCS = "doc_id long, text string, score string, label string"


def plain_terms(text: str) -> Counter:
    return Counter(t for w in text.lower().split() for t in [w + "$", *(w[:n] for n in (4, 5, 6) if n <= len(w))])


def plain_vectors(examples: dict[int, tuple[str, int]], texts: list[str]) -> list[dict]:
    """TF-IDF vectors of length 1 over the terms of the examples, weighted by what a term tells about the label."""
    size = Counter(toxic for _, toxic in examples.values())
    uses = {0: Counter(), 1: Counter()}
    for text, toxic in examples.values():
        uses[toxic].update(set(plain_terms(text)))
    rate, idf = size[1] / len(examples), {}
    for t in uses[0] | uses[1]:
        clean, toxic = uses[0][t], uses[1][t]
        n = clean + toxic
        far = (toxic * math.log(toxic / n / rate) if toxic else 0) + (clean * math.log(clean / n / (1 - rate)) if clean else 0)
        odds = math.log((toxic + rate) / rate) - math.log((clean + 1 - rate) / (1 - rate))
        idf[t] = (math.log((1 + len(examples)) / (1 + n)) + 1) * (0.02 + abs(odds) * (1 - math.exp(-max(0, far))))
    out = []
    for text in texts:
        v = {t: (1 + math.log(k)) * idf[t] for t, k in plain_terms(text).items() if t in idf}
        length = math.sqrt(sum(x * x for x in v.values()))
        out.append({t: x / length for t, x in v.items()})
    return out


def test_nearest_examples_equal_a_plain_computation_and_scores_separate(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "COMMON", 0.2)
    rng = random.Random(1)
    plain, rude = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80)], ["meanie", "bozoed", "bozos", "bozoing"]  # rude words made up for the test
    docs, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        words = rng.choices(plain, k=30) + rng.choices(rude, k=rng.choice([1, 2, 5])) * toxic
        rng.shuffle(words)
        docs.append((i, " ".join(words), None, None))
        labels.append((i, int(toxic)))
    examples = {i: (text, int(i % 4 == 0)) for i, text, _, _ in docs}
    docs.append((400, docs[8][1], None, None))  # equal texts of one label count once
    labels += [(3, None), (None, 1), (9999, 1), (400, 1)]
    table = spark.createDataFrame(docs, DOCS)
    scorer = pickle.loads(pickle.dumps(fit_toxicity(table, spark.createDataFrame(labels, "doc_id long, toxic int"))))
    assert sorted(scorer.ids) == list(range(400)) and 0 < scorer.common.weights.shape[1] < len(scorer.keys)
    texts = ["meanie", "bozos wordaa meanie meanie", "bozoing bozoed unseen", docs[5][1], docs[8][1]]
    vectors = plain_vectors(examples, [text for text, _ in examples.values()] + texts)
    for got, v in zip(scorer.nearest([scorer.vector(t) for t in texts]), vectors[400:], strict=True):
        cosines = [sum(x * e.get(t, 0) for t, x in v.items()) for e in vectors[:400]]
        np.testing.assert_allclose(got[1], sorted(cosines, reverse=True)[:NEIGHBOURS], atol=1e-5)
        np.testing.assert_allclose([cosines[scorer.ids[i]] for i in got[0]], got[1], atol=1e-5)
    more = spark.createDataFrame([(1, "wordba BOZOS!", "x", "x"), (2, "wordca " * 5000, None, None), (3, None, None, None),
                                  (None, "", None, None), (1, "wordba BOZOS!", "x", "x")], DOCS)
    found = [(r["doc_id"], r["score"] >= 0.7) for r in score_toxicity(more, scorer).collect()]
    assert sorted(found, key=str) == [(1, True), (1, True), (2, False), (3, False), (None, False)]
    assert {r["doc_id"] for r in without_toxic(more, scorer).collect()} == {2, 3, None}


def test_a_larger_table_leaves_the_score_of_clear_texts_alike():
    # Examples of either label that stand for one row each, then for 4 toxic and 80 clean rows each.
    few, many = (toxicity._voted(np.array([0.4] * 15), np.full(15, worth), np.ones(15), 0.05) for worth in (1, 4))
    assert few == many > 0.7


def test_rare_toxic_wording_is_found(spark):
    # Every toxic text has a rude word made up for the test that only three other texts share.
    rng = random.Random(3)
    plain = ["".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(80)]
    rude = ["zq" + c * 4 for c in "abcdefghijklmno"]
    docs = [(i, " ".join(rng.choices(plain, k=20) + [rude[i // 4 % 15]] * (i % 4 == 0)), None, None) for i in range(240)]
    scorer = fit_toxicity(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id long, toxic int"))
    more = spark.createDataFrame([(i, f"{plain[i]} {rude[i]}", None, None) for i in range(15)] + [(99, " ".join(plain[:9]), None, None)], DOCS)
    assert {r["doc_id"] for r in score_toxicity(more, scorer).where("score >= 0.7").collect()} == set(range(15))


def test_examples_that_share_no_common_term(spark):
    docs = spark.createDataFrame([(i, f"{chr(97 + i) * 7}", None, None) for i in range(24)], DOCS)
    scorer = fit_toxicity(docs, spark.createDataFrame([(i, i % 2) for i in range(24)], "doc_id long, toxic int"))
    assert scorer.common.weights.shape[1] == 0
    assert [[n["doc_id"] for n in near] for _, near in scorer.score(["ccccccc", "other", None])] == [[2], [], []]


def test_common_terms_are_laid_out_without_copies_of_all_postings():
    terms, examples = 400, 320  # every example has every term
    scorer = ToxicityScorer(np.arange(terms, dtype=np.uint64), np.ones(terms), np.arange(terms + 1) * examples,
                            np.tile(np.arange(examples, dtype=np.int32), terms), np.full(terms * examples, 0.05, np.float32),
                            np.arange(examples), np.zeros(examples, int), np.ones(examples), 0.0)
    tracemalloc.start()
    common = scorer.common
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (common.weights == np.float32(0.05)).all() and peak < 1.5 * common.weights.nbytes


def test_terms_of_many_different_words_take_bounded_memory():
    terms = toxicity.TermsOfWords()
    tracemalloc.start()
    for first in range(0, 250_000, 1000):
        words = [f"{n:x}".translate(str.maketrans("0123456789", "ghijklmnop")) for n in range(first, first + 1000)]
        assert len(terms.of(words)) == sum(1 + sum(len(w) >= n for n in (4, 5, 6)) for w in words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25e6


def test_toxicity_without_labels_scores_zero(spark):
    docs = spark.createDataFrame([(1, "a b", None, None)], DOCS)
    scorer = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["score"] for r in score_toxicity(docs, scorer).collect()] == [0.0]


def test_language_by_words_and_by_parts_of_unseen_words(spark):
    rng = random.Random(2)
    words = {"aa": ["kanto", "kantor", "kavilo", "kasto"], "bb": ["shrimbel", "shrunt", "shrobel"]}  # invented languages
    rows = [(i, " ".join(rng.choices(words[lang], k=8)), lang) for i in range(200) for lang in ["aa", "bb"][i % 2:][:1]]
    model = fit_language_model(spark.createDataFrame([*rows, (999, None, "aa"), (998, "x", None)], "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, "Kanto kasto", "bb"), (2, "shruntbel!", "aa"), (3, "12 ²! __", None), (4, None, None),
                                  (5, "", None), (6, "kavilo " * 30_000, None), (6, "shrunt", None)], "doc_id long, text string, lang_pred string")
    found = identify_languages(docs, model).collect()
    assert sorted((r["doc_id"], r["lang_pred"]) for r in found) == [
        (1, "aa"), (2, "bb"), (3, "und"), (4, "und"), (5, "und"), (6, "aa"), (6, "bb")]
    assert all(0 <= r["score"] <= 1 for r in found)
    empty = fit_language_model(docs.selectExpr("doc_id", "text", "lang_pred AS lang").where("false"))
    assert {r["lang_pred"] for r in identify_languages(docs, empty).collect()} == {"und"}


def greedy(word, pieces):
    count = 0
    while word:
        size = next(n for n in range(len(word), 0, -1) if word[:n] in pieces or n == 1)
        word, count = word[size:], count + 1
    return count


def test_token_counts_equal_greedy_search(spark):
    rng = random.Random(4)
    pieces = {bytes(rng.choices(b"ab c", k=rng.randint(1, 7))) for _ in range(60)}
    counter = LongestMatchCounter(pieces)
    for _ in range(2000):
        word = bytes(rng.choices(b"ab cd", k=rng.randint(0, 25)))
        assert counter.count(word) == greedy(word, pieces)
    docs = spark.createDataFrame([(1, "ab\ta", "x"), (2, None, "x"), (3, "", "x"), (None, "é", "x")], "doc_id long, text string, n_tokens string")
    found = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in count_tokens(docs, {b" a", b"ab"}).collect()}
    assert found == {1: (2, 3), 2: (0, 0), 3: (0, 0), None: (1, 3)}


def test_documents_of_the_tables_have_counts(spark):
    from millrace.llm.token_counts import document_tokens

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert document_tokens(spark, folder).where("n_tokens < n_words").count() == 0
