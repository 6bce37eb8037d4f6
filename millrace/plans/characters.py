"""Jobs over recorded REST responses (``api_responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import characters
from millrace.operators.ancestors import ancestors, parent_links
from millrace.plans.tables import read_table
from millrace.session import work_path
from millrace.sinks import keyed


def character_fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed attempts per character and whether a good response ever arrived."""
    return characters.fetch_failures(read_table(spark, tables_dir, "api_responses"))


CHARACTER_FETCH_FAILURES_SQL = """
WITH r AS (
  SELECT *, COALESCE(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS good
  FROM api_responses)
SELECT character_id, COUNT(*) AS n_attempts, COUNT(*) FILTER (WHERE NOT good) AS n_failed,
       arg_max({'s': http_status, 'e': error}, attempt).s AS last_status,
       arg_max({'s': http_status, 'e': error}, attempt).e AS last_error,
       bool_or(good) AS resolved
FROM r GROUP BY character_id HAVING COUNT(*) FILTER (WHERE NOT good) > 0
"""


def character_latest_profile(spark: SparkSession, tables_dir: str, dst: str | None = None) -> DataFrame:
    """Latest good profile per character, written to a table keyed by character id."""
    profiles = characters.latest_profiles(read_table(spark, tables_dir, "api_responses"))
    dst = dst or work_path(spark, "character-profiles")
    keyed.create(profiles, dst, ["character_id"])
    return keyed.read(spark, dst, profiles.schema)


CHARACTER_LATEST_PROFILE_SQL = f"""
WITH g AS (
  SELECT character_id, arg_max(body, (fetched_at, response_id)) AS body, MAX(fetched_at) AS fetched_at
  FROM api_responses
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
  GROUP BY character_id)
SELECT character_id,
       {', '.join(f"json_extract_string(body, '$.{f}') AS {f}" for f in characters.CHARACTER_FIELDS)},
       fetched_at
FROM g
"""


def character_ancestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known ancestor of the characters with a profile, with the generations between."""
    profiles = characters.latest_profiles(read_table(spark, tables_dir, "api_responses"))
    return ancestors(parent_links(profiles))
