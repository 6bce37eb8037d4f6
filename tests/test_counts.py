"""Key extraction, counting and partial-count merging on lines built here."""

from collections import Counter

from hypothesis import given, settings, strategies as st

from millrace.operators import counts

LINES = ["a,1", "\t a,2", "b", ",3", "", '"x,y",4', "　view,5\r", " Café,6", "zz-last"]


def lines_df(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_first_field_with_and_without_strip(spark):
    df = lines_df(spark, LINES)
    stripped = [r.key for r in counts.first_field_keys(df, strip=True).collect()]
    raw = [r.key for r in counts.first_field_keys(df, strip=False).collect()]
    assert stripped == ["a", "a", "b", "", "", '"x', "view", "Café", "zz-last"]
    assert raw == ["a", "\t a", "b", "", "", '"x', "　view", " Café", "zz-last"]


def test_key_count_keeps_empty_and_last_key(spark):
    got = {r.key: r["count"] for r in counts.key_count(lines_df(spark, LINES)).collect()}
    assert got[""] == 2 and got["a"] == 2 and got["zz-last"] == 1
    assert sum(got.values()) == len(LINES)


def test_normalized_count_merges_case_forms_and_width(spark):
    values = ["View,1", "ＶＩＥＷ,2", "view,3", "café,4", "café,5", "ß,6", "SS,7"]
    got = {r.key: r["count"] for r in counts.normalized_key_count(lines_df(spark, values)).collect()}
    assert got == {"view": 3, "café": 2, "ß": 1, "ss": 1}


def test_parse_key_values_splits_at_last_tab(spark):
    values = ["a\t1", "a\tb\t2", "\t3", "no tab", "k\t 12 \r", "k\t12a", "k\t1.5", "k\tNaN", "k\t",
              "k\t-4", "k\t+5", "k\t1234567890123456789012"]
    out = [(r.key, r.count_value) for r in counts.parse_key_values(lines_df(spark, values)).collect()]
    assert out == [("a", 1), ("a\tb", 2), ("", 3), (None, None), ("k", 12), ("k", None), ("k", None),
                   ("k", None), ("k", None), ("k", -4), ("k", 5), ("k", None)]


def test_merge_and_rejects_partition_the_lines(spark):
    values = ["a\t1", "a\t2", "b\tx", "nothing", "\t7", "a\t-1"]
    df = lines_df(spark, values)
    merged = {r.key: r["count"] for r in counts.key_value_sum(df).collect()}
    assert merged == {"a": 2, "": 7}
    rejects = {r.value: r.reason for r in counts.key_value_rejects(df).collect()}
    assert rejects == {"b\tx": "bad_value", "nothing": "no_tab"}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(["view", "click", "x", "", "ü"]), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=4))
def test_merging_partial_counts_equals_counting_all(spark, keys, parts):
    """Counting each slice and merging the partial counts gives the count over all lines."""
    lines = [f"{k},{i}" for i, k in enumerate(keys)]
    slices = [lines[i::parts] for i in range(parts)]
    partial = []
    for s in slices:
        if s:
            partial += [f"{r.key}\t{r['count']}" for r in counts.key_count(lines_df(spark, s)).collect()]
    merged = {r.key: r["count"] for r in counts.key_value_sum(lines_df(spark, partial)).collect()}
    assert merged == dict(Counter(keys))


def test_heavy_hitters_and_distinct(spark):
    values = ["hot,1"] * 50 + [f"k{i},1" for i in range(150)]
    df = lines_df(spark, values)
    hh = {r.key: r.approx_count for r in counts.heavy_hitters(df, share=0.05).collect()}
    assert hh == {"hot": 50}
    approx = counts.approx_distinct_keys(df).collect()[0].approx_distinct
    assert abs(approx - 151) <= 151 * 0.05
