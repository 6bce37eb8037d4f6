"""All ancestors in a family graph, with the shortest way to each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def id_of_url(url: str) -> Column:
    """The number after the last slash; NULL when there is anything but ASCII digits."""
    last = F.substring_index(url, "/", -1)
    return F.when(last.rlike(r"^[0-9]+\z"), last.try_cast("bigint"))


def parent_links(profiles: DataFrame) -> DataFrame:
    """``(child, parent)`` from ``profiles(character_id, father, mother)``, whose parents are URLs."""
    parents = F.explode(F.array(id_of_url("father"), id_of_url("mother")))
    return (profiles.select(F.col("character_id").alias("child"), parents.alias("parent"))
            .where("parent IS NOT NULL AND child IS NOT NULL").distinct())


def ancestors(links: DataFrame) -> DataFrame:
    """``(character_id, ancestor_id, generations)``: everyone reached from a child over ``links(child,
    parent)``, once, with the fewest links between.

    Each round joins only the pairs that the last one found, so a link is followed once for each pair; a
    pair that is known already is not followed again, which also ends cycles. Nobody is their own
    ancestor. Rounds are checkpointed to the shared folder."""
    links = links.where("child <> parent").distinct().checkpoint(eager=True)
    newest = links.select(F.col("child").alias("character_id"), F.col("parent").alias("ancestor_id"), F.lit(1).alias("generations"))
    found = newest
    while True:
        further = (newest.join(links, F.col("ancestor_id") == F.col("child"))
                   .where("character_id <> parent").select("character_id", F.col("parent").alias("ancestor_id"),
                                                           (F.col("generations") + 1).alias("generations")).distinct())
        newest = further.join(found.select("character_id", "ancestor_id"), ["character_id", "ancestor_id"], "left_anti").checkpoint(eager=True)
        if newest.isEmpty():
            return found
        found = found.unionByName(newest).checkpoint(eager=True)
