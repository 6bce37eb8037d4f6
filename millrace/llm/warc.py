"""Web pages as WARC archives, and archives read back in parallel.

Writing: one record per page. Among pages with equal payloads the one with the largest id is stored
in full and the others are ``revisit`` records that refer to it.

Reading: an archive is split at every occurrence of the version line, so tasks can start anywhere
in a file, but a payload may hold that line too. Each occurrence is a candidate record whose header
gives the offset of its successor. Pointer jumping from the start of each file finds the candidates
that the chain reaches in a logarithmic number of rounds; the others are payload. The archives are
scanned once: where Spark splits them can change from scan to scan, as it follows the number of cores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from millrace.llm.storage import stored
from millrace.plans.tables import read_table
from millrace.session import work_path

VERSION_LINE = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = 1000, records_per_file: int = 50_000) -> None:
    """Write ``pages(page_id, url, html)`` as WARC files below ``path``, a record for each row.

    The payload is the html in UTF-8, a NULL html an empty one. Payloads below
    ``min_revisit_bytes`` are always stored in full, as are rows with a NULL id."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    page = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    full = stored(page.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
                  .agg(F.max("page_id").alias("response_id"), F.count(F.lit(1)).alias("times"))
                  .where("times > 1").drop("times"), "repeated-payloads")
    revisit = F.coalesce(F.col("page_id") < F.col("response_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload"), F.lit(BREAK)).cast("binary")
    block = F.when(revisit, F.lit(b"")).otherwise(F.concat(http, F.col("payload")))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = F.concat(
        F.lit(VERSION_LINE + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "), now,
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: " + REVISIT_PROFILE + "\r\nWARC-Refers-To: <urn:page:"),
                                 F.col("response_id").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit(BREAK))
    (page.join(full, "digest", "left").select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
     .write.option("lineSep", BREAK).option("maxRecordsPerFile", records_per_file).text(path))


def _offsets_in_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each piece starts, counted from the first piece that its input split yields."""
    split, at = None, 0
    for batch in batches:
        file, start = batch.column("file").to_pylist(), batch.column("split").to_pylist()
        sizes = pc.binary_length(batch.column("piece")).to_numpy(zero_copy_only=False)
        offsets = np.empty(len(sizes), np.int64)
        for i, size in enumerate(sizes.tolist()):
            if split != (file[i], start[i]):
                split, at = (file[i], start[i]), 0
            offsets[i] = at
            at += size + len(VERSION_LINE)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(offsets)], names=["file", "split", "piece", "at"])


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.option("lineSep", VERSION_LINE).text(path)
    return (raw.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                       F.col("value").cast("binary").alias("piece"))
            .mapInArrow(_offsets_in_split, "file string, split long, piece binary, at long"))


def _header_bytes() -> Column:
    return F.octet_length(F.substring_index(F.col("piece").cast("string"), BREAK, 1)) + len(BREAK)


def _header_field(name: str) -> Column:
    header = F.substring_index(F.col("piece").cast("string"), BREAK, 1)
    return F.nullif(F.regexp_extract(header, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files below ``path``: ``(file, offset, record_type, record_id, refers_to,
    target_uri, payload_digest, payload)``. The payload is the block, without its HTTP header if it is an
    HTTP message; other records, such as ``conversion``, ``resource`` or ``warcinfo``, have no such header.
    Bytes that no record chain from the start of a file reaches are left out."""
    length = F.expr("try_cast(length_text AS long)")
    scanned = stored(_pieces(spark, path), "warc-pieces", compression="zstd")
    found = stored(scanned.select("file", "split", "at", F.octet_length("piece").alias("bytes"), _header_bytes().alias("header"),
                                  _header_field("Content-Length").alias("length_text"))
                   .withColumn("length", length).drop("length_text"), "warc-candidates")
    in_file = Window.partitionBy("file").orderBy("split")
    splits = stored(found.groupBy("file", "split").agg(F.sum(F.col("bytes") + len(VERSION_LINE)).alias("all"))
                    .select("file", "split", (F.sum("all").over(in_file) - F.col("all")).alias("base")), "warc-splits")
    # A piece starts after its version line; the one before the first version line is no record.
    placed = (found.join(splits, ["file", "split"])
              .withColumn("offset", F.col("base") + F.col("at") - len(VERSION_LINE)))
    ends = F.col("offset") + len(VERSION_LINE) + F.col("header") + F.col("length") + len(BREAK)
    chain = placed.where("offset >= 0").select("file", "offset", ends.alias("next"))
    starts = reachable(chain)

    owner = F.last(F.col("record"), ignorenulls=True).over(Window.partitionBy("file").orderBy("offset"))
    owned = (placed.join(starts.withColumn("record", F.col("offset")), ["file", "offset"], "left")
             .select("file", "split", "at", "offset", owner.alias("record")))
    # Nearly every piece is one whole record; only bytes before the first record and records in several pieces are not.
    pieces = F.count(F.lit(1)).over(Window.partitionBy("file", "record"))
    others = stored(owned.withColumn("pieces", pieces).where("pieces > 1 OR record IS NULL"), "warc-split-records")
    place = ["file", "split", "at"]
    bases = splits.withColumn("base", F.col("base") - len(VERSION_LINE))
    single = (scanned.join(others, place, "left_anti").join(bases, ["file", "split"])
              .select("file", (F.col("base") + F.col("at")).alias("record"), "piece"))
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "piece"))), lambda p: p["piece"].cast("string"))
    joined = (scanned.join(others.where("record IS NOT NULL"), place).groupBy("file", "record")
              .agg(F.array_join(parts, VERSION_LINE).cast("binary").alias("piece")))
    whole = single.unionByName(joined)
    block = F.substr("piece", _header_bytes() + 1, _header_field("Content-Length").cast("int"))
    is_http = F.coalesce(F.lower(_header_field("Content-Type")).startswith("application/http"), F.lit(False))
    http = F.when(is_http, F.octet_length(F.substring_index(block.cast("string"), BREAK, 1)) + len(BREAK)).otherwise(0)
    return whole.select(
        "file", F.col("record").alias("offset"), _header_field("WARC-Type").alias("record_type"),
        _header_field("WARC-Record-ID").alias("record_id"), _header_field("WARC-Refers-To").alias("refers_to"),
        _header_field("WARC-Target-URI").alias("target_uri"), _header_field("WARC-Payload-Digest").alias("payload_digest"),
        F.substr(block, http + 1, F.octet_length(block)).alias("payload"))


def reachable(chain: DataFrame) -> DataFrame:
    """``(file, offset)`` of the candidates in ``chain(file, offset, next)`` that the pointers reach
    from offset 0 of their file. Every round doubles the distance that pointers span."""
    state = stored(chain.withColumn("reached", F.col("offset") == 0), "warc-chain")
    count = state.where("reached").count()
    while True:
        hits = state.where("reached").select("file", F.col("next").alias("offset"), F.lit(True).alias("hit"))
        far = state.select("file", F.col("offset").alias("next"), F.col("next").alias("beyond"))
        state = stored(state.join(hits, ["file", "offset"], "left").join(far, ["file", "next"], "left")
                       .select("file", "offset", F.col("beyond").alias("next"),
                               (F.col("reached") | F.coalesce("hit", F.lit(False))).alias("reached")), "warc-chain")
        now = state.where("reached").count()
        if now == count:
            return state.where("reached").select("file", "offset")
        count = now


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table below the shared work folder, read the archives back and
    describe each page's record; a revisit takes payload size and digest from the record it names."""
    path = work_path(spark, "warc")
    write_warc(read_table(spark, tables_dir, "pages"), path)
    number = lambda c: F.expr(f"try_cast(regexp_extract({c}, '<urn:page:(-?[0-9]*)>', 1) AS long)")
    records = stored(read_warc(spark, path).select(
        number("record_id").alias("page_id"), number("refers_to").alias("refers_to"), "record_type",
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")),
        "warc-records")
    full = (records.where("record_type = 'response' AND page_id IS NOT NULL")
            .groupBy(F.col("page_id").alias("refers_to"))
            .agg(F.max(F.struct("payload_bytes", "payload_digest")).alias("full")))
    revisits = records.where("record_type = 'revisit'").join(full, "refers_to", "left").select(
        "page_id", "full.payload_bytes", "full.payload_digest", "record_type", "refers_to")
    return (records.where("record_type <> 'revisit'")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").unionByName(revisits))
