"""Comparing two full exports of the release catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from millrace.operators.releases import RELEASE, present


def _releases(export: DataFrame, columns: list[str], side: str) -> DataFrame:
    """One row per release with the sorted set of present values of every column."""
    sets = F.struct(*[F.array_sort(F.collect_set(present(c))).alias(f"c{i}") for i, c in enumerate(columns)])
    return export.groupBy(F.col(RELEASE).alias(f"{side}_id")).agg(sets.alias(side))


def export_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Releases that only one of two exports holds, or whose values differ.

    A column differs when its sets of distinct present values (neither NULL nor empty) over the release's
    rows do, so the order of rows and repeated rows don't matter. ``change`` is ``added``, ``removed`` or
    ``changed``; ``changed_columns`` lists the differing columns in table order. Both sides are grouped by
    release and joined on it, which needs no further shuffle. A column that one export lacks is absent
    from all its rows."""
    columns = [c for c in dict.fromkeys([*old.columns, *new.columns]) if c != RELEASE]
    fill = lambda df: df.select("*", *[F.lit(None).cast("string").alias(c) for c in columns if c not in df.columns])
    both = _releases(fill(old), columns, "old").join(_releases(fill(new), columns, "new"),
                                                     F.col("old_id").eqNullSafe(F.col("new_id")), "full")
    differing = F.array_compact(F.array(*[F.when(F.col(f"old.c{i}") != F.col(f"new.c{i}"), F.lit(c)) for i, c in enumerate(columns)]))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.size("changed_columns") > 0, "changed"))
    return (both.select(F.coalesce("new_id", "old_id").alias("release_id"), "old", "new",
                        F.when(F.col("old").isNull() | F.col("new").isNull(), F.array().cast("array<string>")).otherwise(differing)
                        .alias("changed_columns"))
            .withColumn("change", change).where(F.col("change").isNotNull()).select("release_id", "change", "changed_columns"))
