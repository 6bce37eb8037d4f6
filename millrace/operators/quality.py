"""Data-quality audit of a DataFrame.

Every check is exposed on its own and all of them fuse into one report row. The report needs
three passes over the table whatever its width, and a fourth if text columns may be constant:

1. one global aggregate of fixed-width buffers only (so it runs as a code-generated hash
   aggregate): row count, per-column missing counts, non-NULL counts, minimum and maximum
   (constant columns; for text and other variable-width types the extremes of a 64-bit hash),
   text length (size), mean, sample deviation and NaN-free extremes of numeric columns (outliers:
   a column has an outlier exactly when its minimum or maximum lies beyond mean -/+ 3
   deviations), NULL keys and allow-list violations. Columns whose hash extremes agree are only
   candidates for being constant; their exact minimum and maximum are then compared in a pass
   that reads just those columns (usually none);
2. a grouped count on the primary key (repeated key values);
3. a grouped count on all columns (repeated rows).

The grouped counts aggregate map-side before their shuffle, so one key or one row that makes up
a large share of the table collapses before it reaches a single task.

Semantics that the checks share:

* a value is *missing* when it is NULL or, in float and double columns only, NaN;
* ratios, counts and the overall ratio of an empty table are 0 and it has no constant column;
* NULL equals NULL (and NaN equals NaN) when grouping keys and rows;
* map columns are compared as their entries sorted by key.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import (
    BooleanType, ByteType, DateType, DoubleType, FloatType, IntegerType, LongType, MapType, ShortType,
    TimestampNTZType, TimestampType,
)

# Types treated as numeric by the outlier check.
OUTLIER_TYPES = (IntegerType, LongType, FloatType, DoubleType)
# Text width of a timestamp value, yyyy-MM-dd HH:mm:ss.ffffff.
TIMESTAMP_TEXT_BYTES = 26
DEFAULT_MAX_NULL_RATIO = 0.1


@dataclass
class AuditRules:
    """Settings of one table's audit, in the caller's (rule) order."""

    primary_key: list[str] = field(default_factory=list)
    max_null_ratio: float = DEFAULT_MAX_NULL_RATIO
    expected_types: list[tuple[str, str]] = field(default_factory=list)
    allowed_values: list[tuple[str, list[str]]] = field(default_factory=list)
    priority_fields: list[str] = field(default_factory=list)


def rules_from_table(rules_df: DataFrame, table_name: str) -> AuditRules:
    """Read one table's audit settings from a rules table
    ``(rule_id, table_name, rule_type, column_name, rule_value)``.

    The rules are configuration that shapes the plan (which columns get which check), so they are
    brought to the driver; they are a handful of rows per table."""
    return rules_by_table(rules_df.where(F.col("table_name") == table_name)).get(table_name, AuditRules())


def rules_by_table(rules_df: DataFrame) -> dict[str, AuditRules]:
    """Every table's audit settings from a rules table, read in one pass."""
    rows = (rules_df.select("rule_id", "table_name", "rule_type", "column_name", "rule_value")
            .orderBy("rule_id").collect())
    by_table: dict[str, list] = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    return {name: _rules_from_rows(table_rows) for name, table_rows in by_table.items()}


def _rules_from_rows(rows) -> AuditRules:
    rules = AuditRules()
    allowed: dict[str, list[str]] = {}
    for r in rows:
        if r.rule_type == "primary_key" and r.column_name is not None:
            if r.column_name not in rules.primary_key:
                rules.primary_key.append(r.column_name)
        elif r.rule_type == "max_null_ratio" and r.rule_value is not None:
            rules.max_null_ratio = float(r.rule_value)
        elif r.rule_type == "expected_type" and r.column_name is not None:
            rules.expected_types.append((r.column_name, r.rule_value))
        elif r.rule_type == "allowed_value" and r.column_name is not None:
            values = allowed.setdefault(r.column_name, [])
            if r.rule_value is not None and r.rule_value not in values:
                values.append(r.rule_value)
        elif r.rule_type == "priority_field" and r.column_name is not None:
            if r.column_name not in rules.priority_fields:
                rules.priority_fields.append(r.column_name)
    rules.allowed_values = list(allowed.items())
    return rules


def quote(name: str) -> str:
    """Back-quoted column reference, safe for names such as ``count`` or ``a.b``."""
    return "`" + name.replace("`", "``") + "`"


def col_of(name: str) -> Column:
    return F.col(quote(name))


def _is_float(dtype) -> bool:
    return isinstance(dtype, (FloatType, DoubleType))


def missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN in a float or double column."""
    c = col_of(name)
    if _is_float(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


_FIXED_WIDTH = (BooleanType, ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DateType,
                TimestampType, TimestampNTZType)


def fixed_width(df: DataFrame, name: str) -> bool:
    """Whether the column's values have a fixed width (their min/max fit a hash aggregate)."""
    return isinstance(df.schema[name].dataType, _FIXED_WIDTH)


def comparable(df: DataFrame, name: str) -> Column:
    """The column in a form that supports ordering and grouping (maps become sorted entries)."""
    c = col_of(name)
    if isinstance(df.schema[name].dataType, MapType):
        return F.array_sort(F.map_entries(c))
    return c


def text_bytes(df: DataFrame, name: str) -> Column:
    """UTF-8 byte length of the value's text form; NULL for NULL."""
    c = col_of(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.when(c.isNotNull(), F.lit(TIMESTAMP_TEXT_BYTES))
    return F.octet_length(c.cast("string"))


def _extreme_key(df: DataFrame, name: str) -> Column:
    """The value itself for fixed-width types, else a 64-bit hash of it (NULL stays NULL)."""
    c = col_of(name)
    if fixed_width(df, name):
        return c
    return F.when(c.isNotNull(), F.xxhash64(comparable(df, name)))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, OUTLIER_TYPES)]


def _clean_numeric(df: DataFrame, name: str) -> Column:
    c = col_of(name)
    return F.when(~F.isnan(c), c) if _is_float(df.schema[name].dataType) else c


def profile(df: DataFrame, rules: AuditRules | None = None, by: Column | None = None) -> DataFrame:
    """One-row global aggregate holding every per-column measure the checks need; one row for each
    value of ``by`` (as ``part``) if that is given.

    Output fields are positional (``m3`` is the missing count of the 4th column) so that any
    column name is safe. Unused fields are pruned by the optimizer."""
    rules = rules or AuditRules()
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, name in enumerate(df.columns):
        c = col_of(name)
        aggs += [
            F.count_if(missing(df, name)).alias(f"m{i}"),
            F.count(c).alias(f"nn{i}"),
            F.min(_extreme_key(df, name)).alias(f"lo{i}"),
            F.max(_extreme_key(df, name)).alias(f"hi{i}"),
            F.coalesce(F.sum(text_bytes(df, name)), F.lit(0)).cast("bigint").alias(f"b{i}"),
        ]
    for name in numeric_columns(df):
        i = df.columns.index(name)
        v = _clean_numeric(df, name)
        aggs += [
            F.count(v).alias(f"vc{i}"),
            F.avg(v).alias(f"avg{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
            F.min(v).cast("double").alias(f"vmin{i}"),
            F.max(v).cast("double").alias(f"vmax{i}"),
        ]
    keys = [k for k in rules.primary_key if k in df.columns]
    if keys:
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | col_of(k).isNull()
        aggs.append(F.count_if(any_null).alias("null_pk"))
    else:
        aggs.append(F.lit(0).cast("bigint").alias("null_pk"))
    for j, (name, values) in enumerate(rules.allowed_values):
        if name in df.columns:
            text = col_of(name).cast("string")
            bad = text.isNotNull() & ~text.isin(values) if values else text.isNotNull()
            aggs.append(F.count_if(bad).alias(f"u{j}"))
    return df.agg(*aggs) if by is None else df.groupBy(by.alias("part")).agg(*aggs)


# ---------------------------------------------------------------- expressions over a profile row

def _ratio(i: int) -> Column:
    return F.when(F.col("n") > 0, F.col(f"m{i}") / F.col("n")).otherwise(F.lit(0.0))


def _same(a, b) -> bool:
    """Equality in which NaN equals NaN, as in Spark's grouping."""
    return a == b or (a != a and b != b)


def constant_names(df: DataFrame, profile_row) -> list[str]:
    """Constant columns in table order, exact: all-NULL columns, and NULL-free columns whose
    smallest and largest values are equal. Candidates found through hashes are confirmed by an
    exact minimum/maximum over just those columns."""
    n = profile_row["n"]
    if not n:
        return []
    flags: dict[str, bool] = {}
    verify = []
    for i, name in enumerate(df.columns):
        nn, lo, hi = profile_row[f"nn{i}"], profile_row[f"lo{i}"], profile_row[f"hi{i}"]
        if nn == 0:
            flags[name] = True
        elif nn == n and _same(lo, hi):
            flags[name] = fixed_width(df, name)
            if not fixed_width(df, name):
                verify.append(name)
        else:
            flags[name] = False
    if verify:
        exact = df.agg(*[x for j, name in enumerate(verify)
                         for x in (F.min(comparable(df, name)).alias(f"a{j}"), F.max(comparable(df, name)).alias(f"b{j}"))]).first()
        for j, name in enumerate(verify):
            flags[name] = _same(exact[f"a{j}"], exact[f"b{j}"])
    return [name for name in df.columns if flags[name]]


def _outlier_bounds(i: int) -> tuple[Column, Column, Column]:
    """(tested, low bound, high bound) of numeric column ``i``."""
    sd = F.col(f"sd{i}")
    tested = sd.isNotNull() & (sd > 0)
    return tested, F.col(f"avg{i}") - F.lit(3.0) * sd, F.col(f"avg{i}") + F.lit(3.0) * sd


def _has_outlier(i: int) -> Column:
    tested, lo, hi = _outlier_bounds(i)
    return F.coalesce(tested & ((F.col(f"vmax{i}") > hi) | (F.col(f"vmin{i}") < lo)), F.lit(False))


def _overall_ratio(width: int) -> Column:
    if width == 0:
        return F.lit(0.0)
    total = F.lit(0.0)
    for i in range(width):
        total = total + _ratio(i)
    return F.round(total / F.lit(float(width)), 4)


def _names(flags: list[tuple[str, Column]]) -> Column:
    """`", "`-joined names whose flag is true, in the given order; '' when none."""
    if not flags:
        return F.lit("")
    return F.concat_ws(", ", *[F.when(flag, F.lit(name)) for name, flag in flags])


def _top_names(df: DataFrame, k: int) -> Column:
    entries = [F.struct((F.lit(0.0) - _ratio(i)).alias("neg"), F.lit(i).alias("ordinal"),
                        F.lit(name).alias("name")) for i, name in enumerate(df.columns)]
    if not entries:
        return F.lit("")
    ranked = F.slice(F.array_sort(F.array(*entries)), 1, k)
    return F.array_join(F.transform(ranked, lambda e: e["name"]), ", ")


# ---------------------------------------------------------------- single checks

def shape(df: DataFrame) -> DataFrame:
    """total_rows and total_columns."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.lit(len(df.columns)).cast("bigint").alias("total_columns"))


def duplicate_key_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number of key values held by two or more rows (not surplus rows). NULL equals NULL."""
    keys = [k for k in dict.fromkeys(keys) if k in df.columns]
    if not keys:
        return df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("duplicate_pk_count"))
    grouped = (df.groupBy(*[comparable(df, k).alias(f"k{i}") for i, k in enumerate(keys)])
               .agg(F.count(F.lit(1)).alias("rows")))
    return grouped.agg(F.count_if(F.col("rows") > 1).alias("duplicate_pk_count"))


def null_key_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows in which at least one key column is NULL (NaN and '' are values)."""
    return profile(df, AuditRules(primary_key=list(keys))).select(F.col("null_pk").alias("null_pk_count"))


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Number of distinct whole rows present two or more times (NULL equals NULL, NaN equals NaN)."""
    rows = df.groupBy(*[comparable(df, c).alias(f"c{i}") for i, c in enumerate(df.columns)]).count()
    return rows.agg(F.count_if(F.col("count") > 1).alias("duplicate_rows"))


def _explode(one_row: DataFrame, entries: list[Column], empty_schema: str) -> DataFrame:
    """One output row per entry struct of a one-row frame (``empty_schema`` when there are none)."""
    if not entries:
        return one_row.sparkSession.createDataFrame([], empty_schema)
    return one_row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def column_null_ratios(df: DataFrame) -> DataFrame:
    """column_name, ordinal (1-based), null_ratio: missing rows / rows, 0 for an empty table."""
    p = profile(df)
    return _explode(p, [F.struct(F.lit(name).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                                 _ratio(i).alias("null_ratio")) for i, name in enumerate(df.columns)],
                    "column_name string, ordinal int, null_ratio double")


def overall_null_ratio(df: DataFrame) -> DataFrame:
    """Unweighted mean of the column ratios rounded half up to 4 places, and as a percentage."""
    ratio = _overall_ratio(len(df.columns))
    return (profile(df).select(ratio.alias("overall_null_ratio"))
            .withColumn("null_percentage_total", F.round(F.col("overall_null_ratio") * 100.0, 2)))


def top_null_columns(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest null ratios, ties by position; columns without missing values still fill."""
    ratios = column_null_ratios(df)
    order = Window.orderBy(F.desc("null_ratio"), F.asc("ordinal"))
    return (ratios.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("rank", "column_name", "null_ratio"))


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns with exactly one distinct value, NULL being a value (all-NULL is constant).

    The profile row is computed here (one pass, plus an exact pass over candidate columns);
    the result lists at most one row per column."""
    names = constant_names(df, profile(df).first())
    return df.sparkSession.createDataFrame([(c, df.columns.index(c) + 1) for c in names],
                                           "column_name string, ordinal int")


def outlier_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Numeric columns with a value strictly beyond mean -/+ 3 sample deviations (one pass)."""
    cols = columns if columns is not None else numeric_columns(df)
    p = profile(df)
    entries = [F.struct(F.lit(name).alias("column_name"), F.lit(df.columns.index(name) + 1).alias("ordinal"),
                        _has_outlier(df.columns.index(name)).alias("flag")) for name in cols]
    return _explode(p, entries, "column_name string, ordinal int, flag boolean").where("flag").select("column_name", "ordinal")


def outlier_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per numeric column: n, mean, stddev and the number of outlying values.

    The statistics row is materialised (checkpointed) and then broadcast, so the table is scanned
    exactly twice; the broadcast side is a single row."""
    cols = columns if columns is not None else numeric_columns(df)
    idx = [df.columns.index(c) for c in cols]
    stats = profile(df).select(*[x for i in idx for x in (f"vc{i}", f"avg{i}", f"sd{i}")])
    stats = stats.checkpoint(eager=True)
    counts = []
    for name, i in zip(cols, idx):
        tested, lo, hi = _outlier_bounds(i)
        v = _clean_numeric(df, name)
        counts.append(F.count_if(tested & ((v > hi) | (v < lo))).alias(f"o{i}"))
    empty = "column_name string, n bigint, mean double, stddev double, n_outliers bigint, flagged boolean"
    if not cols:
        return df.sparkSession.createDataFrame([], empty)
    joined = df.crossJoin(F.broadcast(stats)).agg(*counts).crossJoin(F.broadcast(stats))
    entries = [F.struct(F.lit(name).alias("column_name"), F.col(f"vc{i}").alias("n"),
                        F.col(f"avg{i}").alias("mean"), F.col(f"sd{i}").alias("stddev"),
                        F.col(f"o{i}").alias("n_outliers"), (F.col(f"o{i}") > 0).alias("flagged"))
               for name, i in zip(cols, idx)]
    return _explode(joined, entries, empty)


def schema_mismatch(df: DataFrame, expected: list[tuple[str, str]]) -> DataFrame:
    """One row per expected type: actual type (NULL when absent), mismatch, and the table-wide flag.

    This reads the schema only; no data is scanned."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = []
    for name, expected_type in expected:
        a = actual.get(name)
        rows.append((name, expected_type, a, a is None or a != expected_type))
    any_mismatch = any(r[3] for r in rows)
    return df.sparkSession.createDataFrame(
        [r + (any_mismatch,) for r in rows],
        "column_name string, expected_type string, actual_type string, mismatch boolean, schema_mismatch boolean")


def has_schema_mismatch(df: DataFrame, expected: list[tuple[str, str]]) -> bool:
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return any(actual.get(name) != t for name, t in expected)


def unexpected_value_columns(df: DataFrame, allowed: list[tuple[str, list[str]]]) -> DataFrame:
    """Columns with a non-NULL value outside their allow-list: column_name, position, n_unexpected.

    Values compare by their text form; a NULL entry in an allow-list is ignored."""
    rules = AuditRules(allowed_values=allowed)
    p = profile(df, rules)
    entries = [F.struct(F.lit(name).alias("column_name"), F.lit(j + 1).alias("position"),
                        F.col(f"u{j}").alias("n_unexpected"))
               for j, (name, _) in enumerate(allowed) if name in df.columns]
    return _explode(p, entries, "column_name string, position int, n_unexpected bigint").where(F.col("n_unexpected") > 0)


def size_estimate(df: DataFrame) -> DataFrame:
    """Total UTF-8 bytes of all non-NULL values' text forms in MiB, rounded half up to 2 places."""
    p = profile(df)
    total = F.lit(0).cast("bigint")
    for i in range(len(df.columns)):
        total = total + F.col(f"b{i}")
    return p.select(F.round(total / F.lit(1048576.0), 2).alias("size_mb_estimate"))


def priority_null_fields(df: DataFrame, fields: list[str]) -> DataFrame:
    """Listed fields that exist and have a missing value: field, position (1-based rule rank)."""
    p = profile(df)
    entries = [F.struct(F.lit(name).alias("field"), F.lit(pos + 1).alias("position"),
                        (F.col(f"m{df.columns.index(name)}") > 0).alias("flag"))
               for pos, name in enumerate(fields) if name in df.columns]
    return _explode(p, entries, "field string, position int, flag boolean").where("flag").select("field", "position")


def _priority_names(df: DataFrame, fields: list[str]) -> Column:
    return _names([(name, F.col(f"m{df.columns.index(name)}") > 0) for name in fields if name in df.columns])


def status(df: DataFrame, rules: AuditRules) -> DataFrame:
    """Verdict from repeated keys, NULL keys, the overall null ratio and priority fields."""
    p = profile(df, rules).select(
        "null_pk", _overall_ratio(len(df.columns)).alias("overall_null_ratio"),
        _priority_names(df, rules.priority_fields).alias("null_priority_fields"))
    dup = duplicate_key_count(df, rules.primary_key)
    out = F.broadcast(p).crossJoin(F.broadcast(dup))
    return out.select(
        "duplicate_pk_count", F.col("null_pk").alias("null_pk_count"), "overall_null_ratio",
        "null_priority_fields", _status_expr(rules.max_null_ratio).alias("status"))


def _status_expr(max_null_ratio: float) -> Column:
    warn = ((F.col("duplicate_pk_count") > 0) | (F.col("null_pk") > 0) |
            (F.col("overall_null_ratio") > F.lit(float(max_null_ratio))) |
            (F.col("null_priority_fields") != ""))
    return F.when(warn, "WARNING").otherwise("OK")


def audit_report(df: DataFrame, table_name: str, rules: AuditRules, as_of: str | None = None,
                 top_k: int = 5) -> DataFrame:
    """The full audit as one 16-field row, in three or four passes over ``df`` (see the module docstring).

    ``as_of`` fixes the report time (ISO-8601 text); by default it is the current UTC time,
    taken when the report is built."""
    width = len(df.columns)
    numeric = numeric_columns(df)
    p = profile(df, rules).checkpoint(eager=True)
    constants = constant_names(df, p.first())
    size = F.lit(0).cast("bigint")
    for i in range(width):
        size = size + F.col(f"b{i}")
    unexpected = [(name, F.col(f"u{j}") > 0) for j, (name, _) in enumerate(rules.allowed_values)
                  if name in df.columns]
    metrics = p.select(
        F.col("n").alias("total_rows"),
        F.col("null_pk"),
        _overall_ratio(width).alias("overall_null_ratio"),
        _top_names(df, top_k).alias("top_null_columns"),
        F.lit(", ".join(constants)).alias("constant_columns"),
        _names([(name, _has_outlier(df.columns.index(name))) for name in numeric]).alias("outlier_columns"),
        _names(unexpected).alias("unexpected_values_columns"),
        _priority_names(df, rules.priority_fields).alias("null_priority_fields"),
        F.round(size / F.lit(1048576.0), 2).alias("size_mb_estimate"),
    )
    dup_keys = duplicate_key_count(df, rules.primary_key)
    dup_rows = duplicate_row_count(df)
    if as_of is None:
        as_of = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%S.%f")
    ts = F.lit(as_of)
    out = F.broadcast(metrics).crossJoin(F.broadcast(dup_keys)).crossJoin(F.broadcast(dup_rows))
    return out.select(
        F.lit(table_name).alias("table_name"),
        ts.alias("timestamp"),
        F.col("total_rows").cast("bigint"),
        F.lit(width).cast("bigint").alias("total_columns"),
        F.col("duplicate_pk_count").cast("bigint"),
        F.col("null_pk").cast("bigint").alias("null_pk_count"),
        F.round(F.col("overall_null_ratio") * 100.0, 2).alias("null_percentage_total"),
        "top_null_columns", "constant_columns", "outlier_columns",
        F.col("duplicate_rows").cast("bigint"),
        "unexpected_values_columns", "null_priority_fields",
        F.lit(has_schema_mismatch(df, rules.expected_types)).alias("schema_mismatch"),
        F.col("size_mb_estimate").cast("double"),
        _status_expr(rules.max_null_ratio).alias("status"),
    )


def _exact_null_ratio(width: int) -> Column:
    """The mean missing-value ratio rounded half up to 4 places, worked out in whole numbers: all columns
    have equally many rows, so it is the share of missing values among all values."""
    absent, values = reduce(Column.__add__, [F.col(f"m{i}") for i in range(width)]), F.col("n") * width
    doubled = absent * 20_000 + values
    return (doubled - doubled % (values * 2)) / (values * 2) / F.lit(10_000.0)


def _single_valued(df: DataFrame, profiled: DataFrame, by: Column) -> DataFrame:
    """Add flags ``same0``, ``same1``, ...: whether a column without NULL holds a single value in a part.

    Text columns whose hashes agree within some part are compared exactly, in one pass over those columns."""
    alike = [F.col(f"lo{i}").eqNullSafe(F.col(f"hi{i}")) & (F.col(f"nn{i}") == F.col("n")) for i in range(len(df.columns))]
    texts = [i for i, c in enumerate(df.columns) if not fixed_width(df, c)]
    seen = profiled.agg(*[F.bool_or(alike[i]) for i in texts]).first() if texts else []
    unsure = [i for i, found in zip(texts, seen) if found]
    flags = [(alike[i] & F.col(f"exact{i}") if i in unsure else alike[i]).alias(f"same{i}") for i in range(len(df.columns))]
    if unsure:
        value = {i: comparable(df, df.columns[i]) for i in unsure}
        exact = df.groupBy(by.alias("exact_part")).agg(*[(F.min(v) == F.max(v)).alias(f"exact{i}") for i, v in value.items()])
        profiled = profiled.join(exact, F.col("part").eqNullSafe(F.col("exact_part")))
    return profiled.select("*", *flags)


def audit_parts(df: DataFrame, by: Column, table_name: str, rules: AuditRules, as_of: Column, top_k: int = 5) -> DataFrame:
    """The audit of every part of a table by itself, a part being the rows with one value of ``by``.

    One report row for each part, with the fields of ``audit_report``; ``as_of`` gives its time from the
    column ``part``. All parts are audited in the same three or four passes: each check is an aggregate
    grouped by part, so their number doesn't matter."""
    width = len(df.columns)
    p = _single_valued(df, profile(df, rules, by).checkpoint(eager=True), by)
    keys = [comparable(df, k).alias(f"k{i}") for i, k in enumerate(rules.primary_key) if k in df.columns]
    every = [comparable(df, c).alias(f"c{i}") for i, c in enumerate(df.columns)]

    def with_repeats(reports: DataFrame, columns: list[Column], name: str) -> DataFrame:
        groups = df.groupBy(by.alias(f"{name}_part"), *columns).count()
        repeats = groups.groupBy(f"{name}_part").agg(F.count_if(F.col("count") > 1).alias(name))
        return reports.join(repeats, F.col("part").eqNullSafe(F.col(f"{name}_part")))

    p = with_repeats(p, every, "duplicate_rows")
    p = with_repeats(p, keys, "duplicate_pk_count") if keys else p.withColumn("duplicate_pk_count", F.lit(0))
    size = reduce(Column.__add__, [F.col(f"b{i}") for i in range(width)])
    unexpected = [(name, F.col(f"u{j}") > 0) for j, (name, _) in enumerate(rules.allowed_values) if name in df.columns]
    constant = [(name, (F.col(f"nn{i}") == 0) | F.col(f"same{i}")) for i, name in enumerate(df.columns)]
    outliers = [(name, _has_outlier(df.columns.index(name))) for name in numeric_columns(df)]
    return (p.withColumn("overall_null_ratio", _exact_null_ratio(width))
            .withColumn("null_priority_fields", _priority_names(df, rules.priority_fields))
            .select(F.lit(table_name).alias("table_name"), as_of.alias("timestamp"), F.col("n").alias("total_rows"),
                    F.lit(width).cast("bigint").alias("total_columns"), F.col("duplicate_pk_count").cast("bigint"),
                    F.col("null_pk").alias("null_pk_count"),
                    F.round(F.col("overall_null_ratio") * 100.0, 2).alias("null_percentage_total"),
                    _top_names(df, top_k).alias("top_null_columns"), _names(constant).alias("constant_columns"),
                    _names(outliers).alias("outlier_columns"), "duplicate_rows",
                    _names(unexpected).alias("unexpected_values_columns"), "null_priority_fields",
                    F.lit(has_schema_mismatch(df, rules.expected_types)).alias("schema_mismatch"),
                    F.round(size / F.lit(1048576.0), 2).alias("size_mb_estimate"),
                    _status_expr(rules.max_null_ratio).alias("status")))


def row_findings(df: DataFrame, row_id: str, rules: AuditRules) -> DataFrame:
    """The records behind an audit's warnings: ``(row_id, check_name, column_name)``, each finding once.

    ``duplicate_key``: the id is on more than one row. ``priority_null``: a priority field is missing.
    ``unexpected_value``: a value is not in its column's allow-list. ``outlier``: a number lies more than
    three sample deviations from its column's mean over all rows. Columns that the table lacks are
    skipped. The statistics are one row, which is broadcast."""
    numeric = [df.columns.index(c) for c in numeric_columns(df)]
    stats = profile(df).select(*[F.col(f"{x}{i}") for i in numeric for x in ("avg", "sd")], "n").checkpoint(eager=True)
    checks = [("priority_null", c, missing(df, c)) for c in rules.priority_fields if c in df.columns]
    checks += [("unexpected_value", c, ~col_of(c).cast("string").isin(values) if values else col_of(c).isNotNull())
               for c, values in rules.allowed_values if c in df.columns]
    for i in numeric:
        tested, low, high = _outlier_bounds(i)
        value = _clean_numeric(df, df.columns[i])
        checks.append(("outlier", df.columns[i], tested & ((value > high) | (value < low))))
    found = F.array_compact(F.array(*[F.when(bad, F.struct(F.lit(check).alias("check_name"), F.lit(c).alias("column_name")))
                                      for check, c, bad in checks]))
    by_value = (df.crossJoin(F.broadcast(stats)).select(col_of(row_id).alias("row_id"), F.explode(found).alias("found"))
                .select("row_id", "found.*").distinct())
    repeated = df.groupBy(col_of(row_id).alias("row_id")).count().where(F.col("count") > 1)
    return by_value.unionByName(repeated.select("row_id", F.lit("duplicate_key").alias("check_name"), F.lit(row_id).alias("column_name")))
