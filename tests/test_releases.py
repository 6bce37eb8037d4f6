"""Release operators and connected components on rows built here."""

import random

from pyspark.sql import functions as F

from millrace.operators import releases
from millrace.operators.components import connected_components

COLS = releases.RELEASE_COLUMNS


def release_rows(spark, rows):
    """Rows given as dicts of the columns that matter; every other column is NULL."""
    full = [tuple(r.get(c) for c in COLS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in COLS))


def test_quarantine_reasons(spark):
    df = release_rows(spark, [
        {"releases_release_id": "1", "releases_release_released": "1999"},
        {"releases_release_id": "2", "releases_release_released": "1999-00-00"},
        {"releases_release_id": "3", "releases_release_released": "19??"},
        {"releases_release_id": "4x", "releases_release_released": "19??"},
        {"releases_release_id": " 5", "releases_release_released": ""},
        {"releases_release_id": "6", "releases_release_released": "2024-13-01"},
        {"releases_release_id": "7", "releases_release_released": None},
        {"releases_release_id": "8", "releases_release_released": "0"},
    ])
    got = {r.releases_release_id: r.reason for r in df.select("releases_release_id",
                                                              releases.quarantine_reason(df).alias("reason")).collect()}
    assert got == {"1": None, "2": None, "3": "bad_released", "4x": "bad_id", " 5": "bad_id",
                   "6": "bad_released", "7": None, "8": "bad_released"}


def test_track_durations_smallest_valid_duration_per_track(spark):
    df = release_rows(spark, [
        {"releases_release_id": "1", "tracklist_track_position": "A1", "tracklist_track_duration": "3:05"},
        {"releases_release_id": "1", "tracklist_track_position": "A1", "tracklist_track_duration": "2:59"},
        {"releases_release_id": "1", "tracklist_track_position": "A2", "tracklist_track_duration": "3.05"},
        {"releases_release_id": "1", "tracklist_track_position": "A3", "tracklist_track_duration": "1:6000"},
        {"releases_release_id": "1", "tracklist_track_position": "", "tracklist_track_duration": "9:00"},
        {"releases_release_id": "2", "tracklist_track_position": None, "tracklist_track_duration": "1:00"},
    ])
    got = {r.release_id: (r.n_tracks, r.n_timed, r.total_seconds) for r in releases.track_durations(df).collect()}
    assert got == {"1": (3, 1, 179), "2": (0, 0, 0)}


def test_one_row_per_release_sorted_sets_and_smallest_values(spark):
    df = release_rows(spark, [
        {"releases_release_id": "1", "releases_release_title": "b", "release_genres_genre": "Rock",
         "artists_artist_id": "10", "tracklist_track_position": "1"},
        {"releases_release_id": "1", "releases_release_title": "", "release_genres_genre": "Jazz",
         "artists_artist_id": "9", "tracklist_track_position": "2"},
        {"releases_release_id": "2"},
    ])
    got = {r.release_id: r for r in releases.one_row_per_release(df).collect()}
    assert got["1"].title == "b" and got["1"].genres == ["Jazz", "Rock"] and got["1"].artist_ids == ["10", "9"]
    assert got["1"].n_tracks == 2 and got["2"].genres == [] and got["2"].title is None


def test_master_main_check(spark):
    df = release_rows(spark, [
        {"releases_release_id": "1", "releases_release_master_id": "m1", "releases_release_master_id_is_main_release": "true"},
        {"releases_release_id": "2", "releases_release_master_id": "m1", "releases_release_master_id_is_main_release": "true"},
        {"releases_release_id": "3", "releases_release_master_id": "m2", "releases_release_master_id_is_main_release": "false"},
        {"releases_release_id": "4", "releases_release_master_id": "m3", "releases_release_master_id_is_main_release": "true"},
        {"releases_release_id": "4", "releases_release_master_id": "m3", "releases_release_master_id_is_main_release": "true"},
        {"releases_release_id": "5", "releases_release_master_id": "0", "releases_release_master_id_is_main_release": "false"},
    ])
    got = {r.master_id: (r.n_releases, r.n_main) for r in releases.master_main_check(df).collect()}
    assert got == {"m1": (2, 2), "m2": (1, 0)}


def brute_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = list(range(1, 120))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [(i, i + 1) for i in range(200, 240)]  # a long chain
    nodes += list(range(200, 241))
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node bigint"),
                               spark.createDataFrame(edges, "src bigint, dst bigint"))
    assert {r.node: r.component for r in got.collect()} == brute_components(edges, nodes)


def test_artist_links_skip_placeholder_and_link_through_releases(spark):
    df = release_rows(spark, [
        {"releases_release_id": "1", "artists_artist_id": "5", "extraartists_artist_id": "77"},
        {"releases_release_id": "1", "artists_artist_id": "12", "extraartists_artist_id": ""},
        {"releases_release_id": "2", "artists_artist_id": "12", "extraartists_artist_id": "3"},
        {"releases_release_id": "3", "artists_artist_id": "77", "extraartists_artist_id": "40"},
    ])
    links = releases.artist_links(df)
    comp = connected_components(links.select(F.col("artist").alias("node")),
                                links.select(F.col("artist").alias("src"), F.col("hub").alias("dst")))
    assert {r.node: r.component for r in comp.collect()} == {3: 3, 5: 3, 12: 3, 40: 40}


def test_column_examples_smallest_value_empty_first(spark):
    df = spark.createDataFrame([("b", None, "zeta"), ("", None, "alpha"), ("a", None, "x" * 50_000)],
                               "p string, q string, r string")
    got = {r.column_name: (r.ordinal, r.example) for r in releases.column_examples(df).collect()}
    assert got == {"p": (1, ""), "q": (2, None), "r": (3, "alpha")}
