"""Exact de-duplication of new documents against an immutable snapshot of known ones.

A snapshot holds one row for each distinct text: its SHA-256 digest and the row that stands for it,
dealt into buckets by digest. Each bucket also has a static binary-fuse filter of 16-bit
fingerprints, about 2.3 bytes a text. A new batch is first grouped by digest on its own, then its distinct digests are
screened by their bucket's filter, in slices when the batch is large for the snapshot. Only the positives, true repeats and one in 65,536 others, join the
exact bucket, where the texts themselves are compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from millrace.llm.ids import rows_with_ids, rows_without_ids
from millrace.llm.storage import stored
from millrace.plans.tables import read_table

BUCKET_TEXTS = 100_000  # distinct texts in a bucket or in a slice of a batch's share of it, about


@dataclass(frozen=True)
class Snapshot:
    """``entries(bucket, digest, doc_id, times)``, ``filters(bucket, seed, segment, fingerprints)``
    and the documents ``texts(doc_id, text)`` that the entries stand for."""

    entries: DataFrame
    filters: DataFrame
    texts: DataFrame
    buckets: int


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finaliser (two multiply and shift steps) over keys offset by a seed."""
    x = keys ^ np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _slots(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three slots for each key, in neighbouring segments of the table."""
    first = ((hashes >> np.uint64(32)) * np.uint64(segments * segment) >> np.uint64(32)).astype(np.int64)
    within = [((hashes >> np.uint64(shift)) & np.uint64(segment - 1)).astype(np.int64) for shift in (18, 0)]
    return np.stack([first, (first + segment) ^ within[0], (first + 2 * segment) ^ within[1]])


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(32))).astype(np.uint16)


def build_fuse_filter(keys: np.ndarray) -> tuple[int, int, np.ndarray]:
    """``(seed, segment length, fingerprints)`` for distinct 64-bit ``keys``.

    Keys that are alone in a slot are taken out round by round; in reverse order each then sets its
    slot so that its three slots combine to its fingerprint. A seed that leaves a core is replaced, and
    the table grows a little with each. Small sets need more room for each key than large ones, and
    segments must grow with the set."""
    log_keys = np.log(max(2, len(keys)))
    segment = 1 << min(18, int(log_keys / np.log(3.33) + 2.25))
    room = max(1.125, 0.875 + 0.25 * np.log(1e6) / log_keys)
    for seed in range(1, 1000):
        hashes = _mix(keys, seed)
        segments = max(1, int(np.ceil(len(keys) * room * (1 + (seed - 1) / 50) / segment)) - 2)
        slots = _slots(hashes, segment, segments)
        size = (segments + 2) * segment
        holders = np.bincount(slots.ravel(), minlength=size)
        which = np.zeros(size, np.int64)
        index = np.arange(len(keys))
        for row in slots:
            np.bitwise_xor.at(which, row, index)
        order = []
        while len(alone := np.flatnonzero(holders == 1)):
            taken, at = np.unique(which[alone], return_index=True)
            order.append((taken, alone[at]))
            for row in slots[:, taken]:
                np.subtract.at(holders, row, 1)
                np.bitwise_xor.at(which, row, taken)
        if sum(len(taken) for taken, _ in order) == len(keys):
            table = np.zeros(size, np.uint16)
            for taken, slot in reversed(order):
                mine = slots[:, taken]
                table[slot] = _fingerprints(hashes[taken]) ^ np.bitwise_xor.reduce(table[mine], axis=0)
            return seed, segment, table
    raise ValueError("keys repeat")


def probe_fuse_filter(seed: int, segment: int, table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for each key that is certainly not in the filter."""
    hashes = _mix(keys, seed)
    slots = _slots(hashes, segment, len(table) // segment - 2)
    return np.bitwise_xor.reduce(table[slots], axis=0) == _fingerprints(hashes)


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(d[8:16] for d in digests), np.uint64)


def _part(parts: int, first_byte: int = 1):
    """One of ``parts`` by four bytes of the digest."""
    return F.pmod(F.conv(F.hex(F.substr("digest", F.lit(first_byte), F.lit(4))), 16, 10).cast("long"), F.lit(parts))


def _digest():
    return F.unhex(F.sha2(F.coalesce(F.col("text").cast("binary"), F.lit(b"")), 256))


def _grouped(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.max("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("times"))


def build_snapshot(rows: DataFrame, texts: DataFrame) -> Snapshot:
    """Snapshot of ``rows(doc_id, digest)`` whose texts are in ``texts(doc_id, text)``."""
    entries = stored(_grouped(rows), "snapshot")
    buckets = entries.count() // BUCKET_TEXTS + 1
    entries = entries.withColumn("bucket", _part(buckets))

    def build(bucket: pd.DataFrame) -> pd.DataFrame:
        seed, segment, table = build_fuse_filter(np.unique(_keys(bucket["digest"])))
        return pd.DataFrame({"bucket": bucket["bucket"].iloc[:1], "seed": seed, "segment": segment,
                             "fingerprints": [table.tobytes()]})

    filters = stored(entries.select("bucket", "digest").groupBy("bucket").applyInPandas(
        build, "bucket long, seed long, segment long, fingerprints binary"), "snapshot-filters")
    return Snapshot(entries, filters, texts, buckets)


def sliced(batch: DataFrame, buckets: int) -> tuple[DataFrame, int]:
    """``batch`` with the ``bucket`` and ``slice`` of each digest, and the number of slices. No slice of
    a bucket has many more than ``BUCKET_TEXTS`` rows, however few buckets the snapshot has."""
    slices = batch.count() // (BUCKET_TEXTS * buckets) + 1
    return batch.withColumn("bucket", _part(buckets)).withColumn("slice", _part(slices, 5)), slices


def screen(batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The rows of ``batch(digest, doc_id, times)`` whose digest the snapshot may hold."""
    def probe(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if not len(filters) or not len(rows):
            return rows.iloc[:0].drop(columns=["bucket", "slice"])
        f = filters.iloc[0]
        hit = probe_fuse_filter(int(f["seed"]), int(f["segment"]), np.frombuffer(f["fingerprints"], np.uint16),
                                _keys(rows["digest"]))
        return rows[hit].drop(columns=["bucket", "slice"])

    dealt, slices = sliced(batch, snapshot.buckets)
    filters = snapshot.filters.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))
    return (dealt.groupBy("bucket", "slice").cogroup(filters.groupBy("bucket", "slice"))
            .applyInPandas(probe, "digest binary, doc_id long, times long"))


def known_texts(batch: DataFrame, texts: DataFrame, snapshot: Snapshot) -> DataFrame:
    """``(digest, known_id, known_times)`` for the rows of ``batch(digest, doc_id, times)`` whose
    text, in ``texts(doc_id, text)``, is byte for byte the text of a snapshot entry."""
    entries = snapshot.entries.select("digest", F.col("doc_id").alias("known_id"), F.col("times").alias("known_times"))
    pairs = stored(screen(batch, snapshot).join(entries, "digest"), "screened")

    def fetch(source: DataFrame, id_col: str, name: str) -> DataFrame:
        wanted = pairs.select(F.col(id_col).alias("doc_id"))
        return (rows_with_ids(source, wanted).select(F.col("doc_id").alias(id_col), _digest().alias("digest"),
                                                     F.coalesce("text", F.lit("")).alias(name))
                .dropDuplicates([id_col, "digest"]))

    same = (pairs.where("doc_id IS NOT NULL AND known_id IS NOT NULL")
            .join(fetch(texts, "doc_id", "new_text"), ["doc_id", "digest"])
            .join(fetch(snapshot.texts, "known_id", "known_text"), ["known_id", "digest"])
            .where(F.col("new_text") == F.col("known_text")))
    return (same.select("digest", "known_id", "known_times")
            .unionByName(pairs.where("doc_id IS NULL OR known_id IS NULL").select("digest", "known_id", "known_times")))


def deduplicate(known: DataFrame, new: DataFrame) -> DataFrame:
    """Decide for every row of two loads ``(doc_id, text)`` whether it stays.

    Returns ``(doc_id, keep_id, group_size, kept, digest)``. Texts are equal when their bytes are; a
    NULL text is an empty one. Of equal texts the row with the largest id stays, and exactly one row
    if that id repeats. Rows with NULL ids stay only if their text has no other id."""
    known, new = (x.select(F.col("doc_id").cast("long").alias("doc_id"), "text") for x in (known, new))
    numbered = F.row_number().over(Window.partitionBy("digest", "doc_id", "fresh").orderBy(F.lit(0)))
    rows = stored(known.select("doc_id", _digest().alias("digest"), F.lit(False).alias("fresh"))
                  .unionByName(new.select("doc_id", _digest().alias("digest"), F.lit(True).alias("fresh")))
                  .withColumn("copy", numbered), "digests")
    snapshot = build_snapshot(rows.where("NOT fresh"), known)
    batch = stored(_grouped(rows.where("fresh")), "batch")
    repeats = stored(known_texts(batch, new, snapshot), "known-texts")
    both = (batch.join(repeats, "digest", "left")
            .select("digest", F.greatest("doc_id", "known_id").alias("keep_id"),
                    (F.col("times") + F.coalesce("known_times", F.lit(0))).alias("group_size"),
                    F.coalesce(F.col("known_id") >= F.col("doc_id"), F.col("doc_id").isNull() & F.col("known_times").isNotNull())
                    .alias("stays_known")))
    old = (snapshot.entries.join(repeats, "digest", "left_anti")
           .select("digest", F.col("doc_id").alias("keep_id"), F.col("times").alias("group_size"),
                   F.lit(True).alias("stays_known")))
    kept = ((F.col("copy") == 1) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
            & (F.col("fresh") != F.col("stays_known")))
    return (rows.join(both.unionByName(old), "digest")
            .select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest"))


def _two_loads(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A table as two loads by a hash of the id; together they are the whole table."""
    late = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 1, F.lit(False))
    return docs.where(~late), docs.where(late)


def unique_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, the one that ``deduplicate`` keeps."""
    decided = stored(deduplicate(*_two_loads(docs)), "duplicates")
    dropped = decided.where("NOT kept").select("doc_id").distinct()
    staying = decided.where("kept").select("doc_id", "digest")
    # Ids with rows of both kinds, and rows without an id, are decided by text.
    unclear = stored(staying.select("doc_id").where("doc_id IS NULL").unionByName(
        staying.select("doc_id").join(dropped, "doc_id", "left_semi")).distinct(), "repeated-ids")
    out = rows_without_ids(docs.where("doc_id IS NOT NULL"), dropped)
    if unclear.isEmpty():
        return out
    row = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", _digest().alias("digest"))
    row = row.where("doc_id IS NULL").unionByName(rows_with_ids(row, unclear))
    first = F.row_number().over(Window.partitionBy("doc_id", "digest").orderBy(F.lit(0)))
    again = row.withColumn("first", first).where("first = 1").alias("r").join(
        staying.alias("s"), F.expr("r.digest = s.digest AND r.doc_id <=> s.doc_id"), "left_semi")
    return out.unionByName(again.select("row.*"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates in the whole ``documents`` table, loaded as a snapshot and a new batch."""
    known, new = _two_loads(read_table(spark, tables_dir, "documents"))
    return deduplicate(known, new).select("doc_id", "keep_id", "group_size", "kept",
                                          F.lower(F.hex("digest")).alias("text_sha256"))
