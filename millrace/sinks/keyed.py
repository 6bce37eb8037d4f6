"""Keyed tables on plain Parquet with merge (upsert) by key.

A keyed table holds one row per key. Its rows are spread over ``buckets`` folders by a hash of
the key; a merge reads and rewrites only the buckets its batch touches (dynamic partition
overwrite), so the cost of a merge follows the batch, not the table. Within a touched bucket the
winner per key is chosen by an aggregate (``max_by`` of an ordering), which combines map-side and
therefore tolerates hot keys.

Each bucket is written by one task, so the bucket count bounds a merge's write parallelism and
sets the size of the unit rewritten: size it at about one bucket per gigabyte of table (the
default suits tables up to some tens of gigabytes) and keep it fixed for the table's life.

The rows read from touched buckets are checkpointed to the shared checkpoint folder before the
overwrite, so the job never reads the files it is replacing and survives executor loss.
Re-running a merge with the same batch leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from millrace.sinks.paths import path_exists

BUCKET = "__bucket"
_PRIORITY = "__priority"


def _bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _winners(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (ties: greatest row values)."""
    payload = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*order, *[F.col(c) for c in payload]))
    return rows.groupBy(*keys).agg(best.alias("__row")).select(*keys, "__row.*")


def create(df: DataFrame, path: str, keys: list[str], order: list[Column] | None = None,
           buckets: int = 16) -> None:
    """Write ``df`` as a new keyed table, keeping one row per key (greatest ``order``)."""
    columns = df.columns
    rows = _winners(df, keys, order or [F.lit(0)]).select(*columns)
    (rows.withColumn(BUCKET, _bucket(keys, buckets)).repartition(BUCKET)
     .write.mode("errorifexists").partitionBy(BUCKET).parquet(path))


def read(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The keyed table without its bucket column. A table that may hold no row needs its ``schema``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).drop(BUCKET)


def merge(batch: DataFrame, path: str, keys: list[str], order: list[Column] | None = None,
          buckets: int = 16, batch_wins_ties: bool = True) -> None:
    """Upsert ``batch`` into the keyed table at ``path`` (created when missing).

    Per key the row with the greatest ``order`` wins; with equal order the batch row wins when
    ``batch_wins_ties`` is set, else the existing row stays. Without ``order`` every batch row
    replaces the row with its key."""
    spark = batch.sparkSession
    columns = batch.columns
    incoming = batch.select(*columns).withColumn(BUCKET, _bucket(keys, buckets))
    if not path_exists(spark, path):
        create(batch, path, keys, order, buckets)
        return
    # The touched bucket ids (at most ``buckets`` integers) become a partition filter, so only
    # those folders are listed and read.
    touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
    if not touched:
        return
    current = spark.read.schema(incoming.schema).parquet(path).where(F.col(BUCKET).isin(touched)).select(*columns, BUCKET)
    tie = F.lit(1 if batch_wins_ties else 0)
    both = (current.withColumn(_PRIORITY, F.lit(1) - tie)
            .unionByName(incoming.withColumn(_PRIORITY, tie)))
    ranked = [*(order or []), F.col(_PRIORITY)]
    merged = _winners(both.drop(BUCKET), keys, ranked).select(*columns)
    merged = merged.withColumn(BUCKET, _bucket(keys, buckets)).checkpoint(eager=True)
    (merged.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))
