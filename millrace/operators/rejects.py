"""Sorting raw JSON lines into events and rejected lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from millrace.sources.files import ISO_LOCAL_TIMESTAMP


def is_json(line: Column) -> Column:
    """Whether a text is exactly one valid JSON value, white space around it aside.

    Spark's parser stops after the first value, so the line is read inside an array and inside an object:
    only a single value leaves both whole. An object that names a field twice is not valid."""
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"line":'), line, F.lit(',"end":0}')))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.coalesce(F.try_variant_get(listed, "$[0]", "variant").isNotNull() & alone
                      & F.try_variant_get(named, "$.end", "int").isNotNull(), F.lit(False))


def sort_lines(lines: DataFrame, schema: StructType, time_field: str = "timestamp") -> DataFrame:
    """Parse the column ``value`` of ``lines`` as objects of ``schema`` (times in UTC).

    Adds the fields of ``schema``, ``reason`` and ``raw_line``. A line that is no JSON value
    (``not_json``), no object (``not_object``) or has a ``time_field`` that is neither null nor a time
    (``bad_timestamp``) keeps its text in ``raw_line`` and has no fields; all others have no reason and no
    ``raw_line``. Fields that are null or absent are no fault."""
    event = F.from_json("value", schema, {"timestampFormat": ISO_LOCAL_TIMESTAMP, "timeZone": "UTC"})
    said_time = F.get_json_object("value", f"$.{time_field}")
    number = said_time.try_cast("double").isNotNull()  # Spark would take it as seconds since 1970
    reason = (F.when(~is_json(F.col("value")), "not_json")
              .when(~F.ltrim("value", F.lit(" \t\r\n")).startswith("{"), "not_object")
              .when(said_time.isNotNull() & (F.col(f"event.{time_field}").isNull() | number), "bad_timestamp"))
    sorted_ = lines.withColumn("event", event).withColumn("reason", reason)
    good = F.col("reason").isNull()
    return sorted_.select(*[c for c in lines.columns if c != "value"],
                          *[F.when(good, F.col(f"event.{f}")).alias(f) for f in schema.fieldNames()],
                          "reason", F.when(~good, F.col("value")).alias("raw_line"))
