import random
from collections import defaultdict

import pytest

from millrace.operators import collaborations
from millrace.operators.ancestors import ancestors, parent_links


def walked(links):
    parents, out = defaultdict(set), set()
    for child, parent in links:
        parents[child].add(parent)
    for start in list(parents):
        seen, level, n = {start}, {start}, 0
        while level:
            level, n = {p for c in level for p in parents.get(c, ())} - seen, n + 1
            seen |= level
            out |= {(start, p, n) for p in level}
    return out


def test_ancestors_equal_a_walk_and_cycles_end(spark):
    rng = random.Random(6)
    links = [(i, rng.randrange(i + 1, i + 9)) for i in range(60) for _ in range(2)] + [(70, 3), (5, 70), (80, 80), (81, 82), (82, 81)]
    got = ancestors(spark.createDataFrame(links, "child long, parent long")).collect()
    assert {tuple(r) for r in got} == walked(links) and len(got) == len(walked(links))


def test_only_numbers_after_the_last_slash_are_parents(spark):
    rows = [(1, "http://x/characters/2", ""), (2, None, "http://x/characters/9a"), (3, "7", "http://x/٣"), (4, "http://x/", "http://x/2")]
    got = parent_links(spark.createDataFrame(rows, "character_id long, father string, mother string")).collect()
    assert {tuple(r) for r in got} == {(1, 2), (3, 7), (4, 2)}
    assert ancestors(parent_links(spark.createDataFrame([], "character_id long, father string, mother string"))).collect() == []


@pytest.mark.parametrize("share", [3, 500])
def test_no_pair_of_a_large_release_is_lost(spark, monkeypatch, share):
    monkeypatch.setattr(collaborations, "SHARE_ARTISTS", share)
    rows = [(r, str(a)) for r in "xy" for a in range(30)] + [("z", "1"), ("z", "2"), ("z", "once"), ("w", "29")]
    got = {(r[0], r[1]): r[2] for r in collaborations.repeated_pairs(spark.createDataFrame(rows, "release string, artist string")).collect()}
    assert len(got) == 30 * 29 // 2 and got[("1", "2")] == 3 and set(got.values()) == {2, 3}
