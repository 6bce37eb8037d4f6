"""Release-export jobs over the ``releases_flat`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.operators import releases
from millrace.operators.collaborations import credits, repeated_pairs
from millrace.operators.components import connected_components
from millrace.plans.tables import read_table
from millrace.session import work_path
from millrace.sinks.files import write_split

RELEASES = "releases_flat"


def releases_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct releases per country and release year."""
    return releases.by_country_year(read_table(spark, tables_dir, RELEASES))


RELEASES_BY_COUNTRY_YEAR_SQL = """
SELECT releases_release_country AS country,
       CASE WHEN regexp_full_match(substr(releases_release_released, 1, 4), '[12][0-9]{3}')
            THEN CAST(substr(releases_release_released, 1, 4) AS INTEGER) END AS year,
       COUNT(DISTINCT releases_release_id) AS n_releases
FROM releases_flat GROUP BY 1, 2
"""


def releases_per_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Releases and rows per label id."""
    return releases.per_label(read_table(spark, tables_dir, RELEASES))


RELEASES_PER_LABEL_SQL = """
SELECT release_labels_label_id AS label_id, MIN(release_labels_label_name) AS label_name,
       COUNT(DISTINCT releases_release_id) AS n_releases, COUNT(*) AS n_rows
FROM releases_flat GROUP BY 1
"""


def releases_genre_style_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct releases per genre and per style."""
    return releases.genre_style_counts(read_table(spark, tables_dir, RELEASES))


RELEASES_GENRE_STYLE_COUNTS_SQL = """
SELECT 'genre' AS kind, release_genres_genre AS name, COUNT(DISTINCT releases_release_id) AS n_releases
FROM releases_flat WHERE release_genres_genre <> '' GROUP BY 2
UNION ALL
SELECT 'style', release_styles_style, COUNT(DISTINCT releases_release_id)
FROM releases_flat WHERE release_styles_style <> '' GROUP BY 2
"""


def releases_one_row_per_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per release with its labels, genres, styles, artists and track count."""
    return releases.one_row_per_release(read_table(spark, tables_dir, RELEASES))


def _sorted_set_sql(c: str) -> str:
    return f"COALESCE(list_sort(list(DISTINCT NULLIF({c}, '')) FILTER (WHERE NULLIF({c}, '') IS NOT NULL)), [])"


RELEASES_ONE_ROW_PER_RELEASE_SQL = f"""
SELECT releases_release_id AS release_id,
       MIN(NULLIF(releases_release_title, '')) AS title,
       MIN(NULLIF(releases_release_country, '')) AS country,
       MIN(NULLIF(releases_release_released, '')) AS released,
       MIN(NULLIF(releases_release_status, '')) AS status,
       MIN(NULLIF(releases_release_data_quality, '')) AS data_quality,
       MIN(NULLIF(releases_release_master_id, '')) AS master_id,
       {_sorted_set_sql('release_labels_label_id')} AS label_ids,
       {_sorted_set_sql('release_genres_genre')} AS genres,
       {_sorted_set_sql('release_styles_style')} AS styles,
       {_sorted_set_sql('artists_artist_id')} AS artist_ids,
       COUNT(DISTINCT NULLIF(tracklist_track_position, '')) AS n_tracks
FROM releases_flat GROUP BY 1
"""


def releases_track_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks, timed tracks and total seconds per release."""
    return releases.track_durations(read_table(spark, tables_dir, RELEASES))


RELEASES_TRACK_DURATIONS_SQL = """
WITH t AS (
  SELECT releases_release_id AS release_id, NULLIF(tracklist_track_position, '') AS pos,
         MIN(CASE WHEN NULLIF(tracklist_track_position, '') IS NOT NULL
                   AND regexp_full_match(tracklist_track_duration, '[0-9]{1,3}:[0-5][0-9]')
                  THEN tracklist_track_duration END) AS dur
  FROM releases_flat GROUP BY 1, 2)
SELECT release_id, COUNT(pos) AS n_tracks, COUNT(dur) AS n_timed,
       CAST(COALESCE(SUM(CAST(split_part(dur, ':', 1) AS BIGINT) * 60 + CAST(split_part(dur, ':', 2) AS BIGINT)), 0) AS BIGINT)
         AS total_seconds
FROM t GROUP BY 1
"""


def releases_master_main_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masters without exactly one main release."""
    return releases.master_main_check(read_table(spark, tables_dir, RELEASES))


RELEASES_MASTER_MAIN_CHECK_SQL = """
WITH r AS (
  SELECT releases_release_master_id AS master_id, releases_release_id,
         bool_or(COALESCE(releases_release_master_id_is_main_release = 'true', false)) AS main
  FROM releases_flat
  WHERE releases_release_master_id IS NOT NULL AND releases_release_master_id NOT IN ('', '0')
  GROUP BY 1, 2)
SELECT master_id, COUNT(*) AS n_releases, COUNT(*) FILTER (WHERE main) AS n_main
FROM r GROUP BY 1 HAVING COUNT(*) FILTER (WHERE main) <> 1
"""


def releases_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export without exact repeated rows."""
    return releases.dedupe(read_table(spark, tables_dir, RELEASES))


RELEASES_DEDUPE_SQL = "SELECT DISTINCT * FROM releases_flat"


def releases_quarantine_bad_rows(spark: SparkSession, tables_dir: str, dst: str | None = None) -> DataFrame:
    """Split rows into a clean table and a quarantine with reasons, from one pass; returns the
    quarantine. Folders: ``dst/split=clean`` and ``dst/split=quarantine``."""
    df = read_table(spark, tables_dir, RELEASES)
    dst = dst or work_path(spark, "releases-split")
    reason = releases.quarantine_reason(df)
    tagged = df.withColumn("reason", reason).withColumn(
        "split", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    write_split(tagged, dst, "split")
    return spark.read.schema(tagged.schema).parquet(dst).where("split = 'quarantine'").drop("split")


RELEASES_QUARANTINE_BAD_ROWS_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN NOT COALESCE(regexp_full_match(releases_release_id, '[0-9]+'), false) THEN 'bad_id'
    WHEN releases_release_released IS NOT NULL AND releases_release_released <> ''
         AND NOT regexp_full_match(releases_release_released, '[12][0-9]{3}')
         AND NOT regexp_full_match(releases_release_released, '[12][0-9]{3}-(0[0-9]|1[0-2])-([0-2][0-9]|3[01])')
    THEN 'bad_released' END AS reason
  FROM releases_flat) WHERE reason IS NOT NULL
"""


def column_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every release column with its smallest non-NULL value."""
    return releases.column_examples(read_table(spark, tables_dir, RELEASES))


COLUMN_EXAMPLES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS ordinal, MIN({c}) AS example FROM releases_flat"
    for i, c in enumerate(releases.RELEASE_COLUMNS))


def artist_credit_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of artists credited on the same releases."""
    links = releases.artist_links(read_table(spark, tables_dir, RELEASES)).checkpoint(eager=True)
    nodes = links.select(F.col("artist").alias("node"))
    edges = links.select(F.col("artist").alias("src"), F.col("hub").alias("dst"))
    labels = connected_components(nodes, edges)
    names = links.groupBy("artist").agg(F.min("artist_id").alias("name"))
    comp = labels.join(names.select(F.col("artist").alias("component"), F.col("name").alias("component_id")), "component")
    return (links.select("artist_id", "artist").distinct()
            .join(comp.select(F.col("node").alias("artist"), "component_id"), "artist")
            .select("artist_id", F.col("component_id").alias("component")))


def artist_collaborations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of artists credited together on two or more releases."""
    return repeated_pairs(credits(read_table(spark, tables_dir, RELEASES)))


ARTIST_COLLABORATIONS_SQL = """
WITH c AS (
  SELECT DISTINCT releases_release_id AS release, unnest([artists_artist_id, extraartists_artist_id]) AS artist FROM releases_flat)
SELECT a.artist AS artist_a, b.artist AS artist_b, COUNT(*) AS n_releases
FROM c a JOIN c b ON a.release = b.release AND a.artist < b.artist
WHERE a.artist NOT IN ('', '77') AND b.artist NOT IN ('', '77') GROUP BY ALL HAVING COUNT(*) >= 2
"""
