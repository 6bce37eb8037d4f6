import random

import pytest

from millrace.llm import spelling
from millrace.llm.spelling import spelling_forms, text_words


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> set:
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms, rows = {}, {}
    for w, n in words.items():
        best = sorted((-words[x], x) for x in words if near(w, x))
        forms[w] = best[0] if best and -best[0][0] >= 5 * n else None
        rows[w] = len(best)
    out = set()
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root][1]
        out.add((w, forms[w] and forms[w][1], root, n, rows[w], forms[w] and -forms[w][0]))
    return out


@pytest.mark.parametrize("part_words", [spelling.PART_WORDS, 7])
def test_forms_equal_a_comparison_of_all_pairs(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    monkeypatch.setattr(spelling, "BATCH_WORDS", 500)
    rng = random.Random(5)
    counts = {"".join(rng.choices("abé", k=rng.choice([5, 6, 7, 8]))): rng.choice([1, 5, 6, 30, 31, 160]) for _ in range(260)}
    counts |= {"x" * 3_000: 6, "x" * 2_999 + "y": 30, "x" * 3_001: 30, "wörter": 9, "worter": 50, "abc\U0001F600def": 5, "abcdef": 25}
    rows = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n int").selectExpr(
        "explode(array_repeat(word, n)) AS word", "1 AS n", "2 AS size")
    got = spelling_forms(rows).collect()
    assert {tuple(r) for r in got} == expected(counts) and len(got) == len(expected(counts))


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string")).collect() == []
    with pytest.raises(ValueError):
        spelling_forms(spark.createDataFrame([], "word string"), ratio=1)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straßen STRASSEN-Übermut kurz ab×cde÷f xĀabcdefg"), (2, None), (3, "")],
                                 "doc_id long, text string")
    assert [tuple(r) for r in text_words(docs).collect()] == [
        (1, "straßen"), (1, "strassen"), (1, "Übermut"), (1, "ab×cde÷f"), (1, "abcdefg")]
