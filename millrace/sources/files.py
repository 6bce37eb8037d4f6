"""Batch readers for CSV, JSON, text and Parquet files.

Every reader takes a path (file, folder or glob, any Hadoop file system) and returns a
DataFrame. A declared schema is accepted wherever the format allows it: inference costs a full
extra pass over the input, which matters far more than anything else at scale.

CSV records may contain quoted line breaks. Reading them whole needs ``multi_line=True``, and a
multi-line file cannot be split: each file becomes one task. Large exports should therefore be
landed as many files, not one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (
    ByteType, IntegerType, LongType, ShortType, StringType, StructField, StructType,
)

from millrace.functions.text import drop_trailing_cr

# CSV dialect of the exports: double quote as quote and as its own escape ("" inside a value).
CSV_DIALECT = {"quote": '"', "escape": '"'}


def string_schema(columns: list[str]) -> StructType:
    """All-string schema with the given column names, in order."""
    return StructType([StructField(c, StringType()) for c in columns])


def _csv_reader(spark: SparkSession, multi_line: bool):
    return (spark.read.options(**CSV_DIALECT).option("header", True)
            .option("multiLine", multi_line))


def csv_scan_inferred(spark: SparkSession, path: str, multi_line: bool = False,
                      widen_integers: bool = True) -> DataFrame:
    """Headered CSV with column types inferred from the data (one extra pass over the input).

    With ``widen_integers`` whole-number columns come back as bigint whatever width was inferred,
    so the schema does not depend on the magnitude of the values in a particular input. An empty field
    is NULL, a quoted empty one an empty text."""
    df = _csv_reader(spark, multi_line).option("nullValue", "\0").option("inferSchema", True).csv(path)
    if widen_integers:
        df = df.select(*[F.col(f"`{f.name}`").cast(LongType()).alias(f.name)
                         if isinstance(f.dataType, (ByteType, ShortType, IntegerType)) else F.col(f"`{f.name}`")
                         for f in df.schema.fields])
    return df


def csv_scan_strings(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Headered CSV, names from the header, every column a string, no inference pass."""
    return _csv_reader(spark, multi_line).option("inferSchema", False).csv(path)


def csv_scan_declared(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True,
                      check_header: bool = True) -> DataFrame:
    """Headered CSV bound to a declared schema.

    With ``check_header`` every file's header must name the declared columns in order and no
    others; a file whose header differs is left out as a whole instead of being bound to columns
    by position (``check_csv_headers`` reports such files by the same rule). Damaged files raise."""
    reader = _csv_reader(spark, multi_line)
    if not check_header:
        return reader.schema(schema).csv(path)
    if multi_line:
        raw = reader.option("header", False).schema(positional_schema(schema)).csv(path)
        return rows_under_header(raw.withColumn("_file", F.col("_metadata.file_path")), schema)
    report = check_csv_headers(spark, path, schema.fieldNames(), multi_line)
    good = [r["file_path"] for r in report.where("header_ok").select("file_path").collect()]
    return reader.schema(schema).csv(good) if good else spark.createDataFrame([], schema)


def positional_schema(schema: StructType) -> StructType:
    """A text column for each declared one, and one more that shows surplus columns."""
    return string_schema([f"_c{i}" for i in range(len(schema) + 1)])


def rows_under_header(raw: DataFrame, schema: StructType) -> DataFrame:
    """Rows of the files whose first record names the columns of ``schema``, cast to its types.

    ``raw`` holds the positional columns, then ``_file`` and any columns to keep. Multi-line files are
    not split, so a task meets each file's header first and decides on the rows that follow."""
    import pyarrow as pa

    expected = [*schema.fieldNames(), None]

    def keep(batches):
        file, good = None, False
        for batch in batches:
            mask = []
            for i, name in enumerate(batch.column("_file").to_pylist()):
                if name != file:
                    file, good = name, [batch.column(c)[i].as_py() for c in range(len(expected))] == expected
                    mask.append(False)
                else:
                    mask.append(good)
            yield batch.filter(pa.array(mask, pa.bool_()))

    rows = raw.mapInArrow(keep, raw.schema)
    declared = [F.col(f"_c{i}").try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return rows.select(*declared, *raw.columns[len(expected) + 1:])


def check_csv_headers(spark: SparkSession, path: str, columns: list[str],
                      multi_line: bool = True) -> DataFrame:
    """Per file: its header, whether it names ``columns`` in order and no others, and its record count.

    One pass: the files are read without a header, positionally, and the first record of each
    file is its header: the record of the split starting at offset 0 with the smallest row id
    (row ids grow in read order within a task). Columns: ``file_path``, ``header_ok``, ``header``
    (array of names) and ``n_records`` (records after the header)."""
    width = len(columns)
    raw = (spark.read.options(**CSV_DIALECT).option("header", False).option("multiLine", multi_line)
           .schema(string_schema([f"_c{i}" for i in range(width + 1)])).csv(path)
           .select("*", F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_block_start").alias("split_start"),
                   F.monotonically_increasing_id().alias("row_no")))
    record = F.struct(F.array(*[F.col(f"_c{i}") for i in range(width)]).alias("header"),
                      F.col(f"_c{width}").isNull().alias("complete"))
    first = F.struct("split_start", "row_no")
    per_file = raw.groupBy("file_path").agg(F.min_by(record, first).alias("first"),
                                             (F.count(F.lit(1)) - 1).alias("n_records"))
    expected = F.array(*[F.lit(c) for c in columns])
    return per_file.select("file_path",
                           F.coalesce((F.col("first.header") == expected) & F.col("first.complete"), F.lit(False))
                           .alias("header_ok"), "first.header", "n_records")


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Parquet folder; a folder written by a streaming sink is read through its commit log, so
    files no batch committed are ignored."""
    return spark.read.parquet(path)


def json_document_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Pretty-printed JSON documents (an object or an array of objects per file), one row per
    array element. Fields absent from an object are NULL; fields not declared are ignored."""
    reader = spark.read.option("multiLine", True).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


# JSON timestamps: ISO-8601 without zone, a fraction of 0 to 6 digits, read in UTC.
ISO_LOCAL_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]"


def json_lines_scan(spark: SparkSession, path: str, schema: StructType,
                    timestamp_format: str = ISO_LOCAL_TIMESTAMP) -> DataFrame:
    """JSON-lines files with a declared schema (timestamps typed, no inference pass)."""
    return (spark.read.schema(schema).option("timestampFormat", timestamp_format)
            .option("timeZone", "UTC").json(path))


def text_line_scan(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` as ``value``: no header, no quoting.

    Lines end at line feeds only; one carriage return before the line feed is part of the line
    ending and removed, while a carriage return elsewhere stays in the text."""
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
            .select(drop_trailing_cr("value").alias("value")))
