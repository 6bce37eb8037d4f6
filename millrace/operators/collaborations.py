"""Pairs of artists who are credited together on several releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from millrace.operators.releases import PLACEHOLDER_ARTIST, RELEASE, present

SHARE_ARTISTS = 500  # artists of one release that a task pairs with the others, about


def credits(df: DataFrame) -> DataFrame:
    """Distinct ``(release, artist)``, whichever of the two credit columns names the artist."""
    artist = F.explode(F.array(present("artists_artist_id"), present("extraartists_artist_id")))
    return (df.where(F.col(RELEASE).isNotNull()).select(F.col(RELEASE).alias("release"), artist.alias("artist"))
            .where(F.col("artist").isNotNull() & (F.col("artist") != PLACEHOLDER_ARTIST)).distinct())


def repeated_pairs(credits: DataFrame, least: int = 2) -> DataFrame:
    """``(artist_a, artist_b, n_releases)`` of artists who share at least ``least`` releases.

    Artists on fewer releases in all, and releases with a single artist left, cannot matter and go
    first. The artists of a large release are dealt into shares, each of which is paired with all of them
    by itself, so that no task holds all pairs of a release; pairs are counted before they are shuffled."""
    often = credits.groupBy("artist").count().where(F.col("count") >= least).select("artist")
    kept = credits.join(often, "artist", "left_semi").checkpoint(eager=True)
    shares = (kept.groupBy("release").count().where(F.col("count") > 1)
              .select("release", F.ceil(F.col("count") / SHARE_ARTISTS).cast("int").alias("shares")))
    dealt = kept.join(shares, "release")
    left = dealt.select("release", F.pmod(F.xxhash64("artist"), F.col("shares")).cast("int").alias("share"), F.col("artist").alias("artist_a"))
    right = dealt.select("release", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.col("artist").alias("artist_b"))
    return (left.join(right, ["release", "share"]).where(F.col("artist_a") < F.col("artist_b"))
            .groupBy("artist_a", "artist_b").agg(F.count("*").alias("n_releases")).where(F.col("n_releases") >= least))
