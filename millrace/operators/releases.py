"""Jobs over the flattened music-release export (one row per exploded combination).

A release spans a bounded number of adjacent rows, so grouping by release never forms a large
group; grouping by label, country or genre can (one self-release label carries about a tenth of
the rows), which is why every such count is a map-side-combined aggregate, including the
distinct-release counts (Spark plans them as two aggregation levels).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

RELEASE = "releases_release_id"

# The 50 columns of the export, in order: prefix + suffix.
RELEASE_COLUMNS = [
    "artists_artist_anv", "artists_artist_id", "artists_artist_join", "artists_artist_name",
    "companies_company_catno", "companies_company_entity_type", "companies_company_entity_type_name",
    "companies_company_id", "companies_company_name", "companies_company_resource_url",
    "extraartists_artist_anv", "extraartists_artist_id", "extraartists_artist_name", "extraartists_artist_role",
    "extraartists_artist_tracks",
    "format_descriptions_description",
    "release_formats_format_name", "release_formats_format_qty", "release_formats_format_text",
    "release_genres_genre",
    "release_identifiers_identifier_description", "release_identifiers_identifier_type",
    "release_identifiers_identifier_value",
    "release_labels_label_catno", "release_labels_label_id", "release_labels_label_name",
    "release_series_series_catno", "release_series_series_id", "release_series_series_name",
    "release_styles_style",
    "release_videos_video_duration", "release_videos_video_embed", "release_videos_video_src",
    "releases_release_country", "releases_release_data_quality", "releases_release_id",
    "releases_release_master_id", "releases_release_master_id_is_main_release", "releases_release_notes",
    "releases_release_released", "releases_release_status", "releases_release_title",
    "sub_tracks_track_duration", "sub_tracks_track_position", "sub_tracks_track_title",
    "tracklist_track_duration", "tracklist_track_position", "tracklist_track_title",
    "videos_video_description", "videos_video_title",
]

# Placeholder artist id used on compilations; it links unrelated artists, so graphs skip it.
PLACEHOLDER_ARTIST = "77"


def present(col: str | Column) -> Column:
    """The value when it is neither NULL nor empty, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != "", c)


def release_year(col: str = "releases_release_released") -> Column:
    """Year from the first four characters when they are ASCII digits from 1000 to 2999."""
    head = F.substring(F.col(col), 1, 4)
    return F.when(head.rlike(r"^[12][0-9]{3}\z"), head.cast("int"))


def by_country_year(df: DataFrame) -> DataFrame:
    """Distinct releases per (country as written, release year)."""
    return (df.groupBy(F.col("releases_release_country").alias("country"), release_year().alias("year"))
            .agg(F.count_distinct(RELEASE).alias("n_releases")))


def per_label(df: DataFrame) -> DataFrame:
    """Per label id (NULL is a group): smallest name, distinct releases and rows."""
    return (df.groupBy(F.col("release_labels_label_id").alias("label_id"))
            .agg(F.min("release_labels_label_name").alias("label_name"),
                 F.count_distinct(RELEASE).alias("n_releases"),
                 F.count(F.lit(1)).alias("n_rows")))


def genre_style_counts(df: DataFrame) -> DataFrame:
    """Distinct releases per genre and per style, from one scan (both facets exploded together)."""
    facets = F.array(F.struct(F.lit("genre").alias("kind"), present("release_genres_genre").alias("name")),
                     F.struct(F.lit("style").alias("kind"), present("release_styles_style").alias("name")))
    tagged = df.select(RELEASE, F.explode(facets).alias("f")).select(RELEASE, "f.kind", "f.name")
    return (tagged.where(F.col("name").isNotNull()).groupBy("kind", "name")
            .agg(F.count_distinct(RELEASE).alias("n_releases")))


def _sorted_set(col: str) -> Column:
    return F.array_sort(F.collect_set(present(col)))


def one_row_per_release(df: DataFrame) -> DataFrame:
    """Collapse the export to one row per release: smallest present release-level values,
    sorted distinct label ids, genres, styles and artist ids, and the number of tracks."""
    return df.groupBy(F.col(RELEASE).alias("release_id")).agg(
        F.min(present("releases_release_title")).alias("title"),
        F.min(present("releases_release_country")).alias("country"),
        F.min(present("releases_release_released")).alias("released"),
        F.min(present("releases_release_status")).alias("status"),
        F.min(present("releases_release_data_quality")).alias("data_quality"),
        F.min(present("releases_release_master_id")).alias("master_id"),
        _sorted_set("release_labels_label_id").alias("label_ids"),
        _sorted_set("release_genres_genre").alias("genres"),
        _sorted_set("release_styles_style").alias("styles"),
        _sorted_set("artists_artist_id").alias("artist_ids"),
        F.count_distinct(present("tracklist_track_position")).alias("n_tracks"),
    )


# minutes:seconds, 1-3 ASCII digits, a colon, seconds 00-59.
_M_SS = "^([0-9]{1,3}):([0-5][0-9])\\z"


def track_durations(df: DataFrame) -> DataFrame:
    """Per release: tracks (distinct present positions), tracks with an m:ss duration and their
    total seconds. A track's duration is its smallest valid duration text."""
    pos = present("tracklist_track_position")
    dur = F.col("tracklist_track_duration")
    valid = F.when(pos.isNotNull() & dur.rlike(_M_SS), dur)
    tracks = (df.groupBy(F.col(RELEASE).alias("release_id"), pos.alias("pos"))
              .agg(F.min(valid).alias("dur")))
    secs = (F.regexp_extract("dur", _M_SS, 1).cast("bigint") * 60 + F.regexp_extract("dur", _M_SS, 2).cast("bigint"))
    return (tracks.groupBy("release_id")
            .agg(F.count("pos").alias("n_tracks"), F.count("dur").alias("n_timed"),
                 F.coalesce(F.sum(F.when(F.col("dur").isNotNull(), secs)), F.lit(0)).cast("bigint").alias("total_seconds")))


def master_main_check(df: DataFrame) -> DataFrame:
    """Masters (id not NULL, empty or '0') whose number of main releases is not exactly one."""
    master = F.col("releases_release_master_id")
    is_main = F.col("releases_release_master_id_is_main_release") == "true"
    per_release = (df.where(master.isNotNull() & (master != "") & (master != "0"))
                   .groupBy(master.alias("master_id"), F.col(RELEASE))
                   .agg(F.max(F.coalesce(is_main, F.lit(False))).alias("main")))
    return (per_release.groupBy("master_id")
            .agg(F.count(F.lit(1)).alias("n_releases"), F.count_if("main").alias("n_main"))
            .where(F.col("n_main") != 1))


def dedupe(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows (NULL equals NULL, text compared exactly)."""
    return df.dropDuplicates()


def quarantine_reason(df: DataFrame) -> Column:
    """``bad_id`` when the release id is not ASCII digits; else ``bad_released`` when the release
    date is present and is neither yyyy nor yyyy-MM-dd (year 1000-2999, month 00-12, day 00-31);
    else NULL."""
    rid = F.col(RELEASE)
    rel = F.col("releases_release_released")
    ok_date = rel.rlike(r"^[12][0-9]{3}\z") | rel.rlike(r"^[12][0-9]{3}-(0[0-9]|1[0-2])-([0-2][0-9]|3[01])\z")
    bad_id = ~F.coalesce(rid.rlike(r"^[0-9]+\z"), F.lit(False))
    bad_released = rel.isNotNull() & (rel != "") & ~ok_date
    return F.when(bad_id, "bad_id").when(bad_released, "bad_released")


def column_examples(df: DataFrame) -> DataFrame:
    """Every column with its smallest non-NULL value (byte order), whole; one aggregate pass."""
    row = df.agg(*[F.min(F.col(f"`{c}`").cast("string")).alias(f"e{i}") for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"), F.col(f"e{i}").alias("example"))
               for i, c in enumerate(df.columns)]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def artist_links(df: DataFrame) -> DataFrame:
    """Edges that connect all artists credited on the same release without listing all pairs:
    every artist of a release is linked to the release's smallest artist (a star per release).
    Artists are numbered by their integer value; columns ``artist``, ``hub`` (bigint) and ``artist_id``."""
    credits = df.select(RELEASE, F.explode(F.array(present("artists_artist_id"), present("extraartists_artist_id"))).alias("artist_id"))
    credits = (credits.where(F.col("artist_id").isNotNull() & (F.col("artist_id") != PLACEHOLDER_ARTIST))
               .withColumn("artist", F.col("artist_id").cast("bigint")).distinct())
    hubs = credits.groupBy(RELEASE).agg(F.min("artist").alias("hub"))
    return credits.join(hubs, RELEASE).select("artist", "hub", "artist_id")
