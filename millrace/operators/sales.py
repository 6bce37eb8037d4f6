"""Sales summaries: grouped sums, profit ranking, month/day/year dates and quartiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from millrace.functions.dates import is_bad_mdy, parse_mdy


def group_sums(df: DataFrame, keys: tuple[str, ...] = ("region", "category"),
               measures: tuple[tuple[str, str], ...] = (("sales", "Total_Sales"), ("profit", "Total_Profit"),
                                                        ("quantity", "Total_Quantity"))) -> DataFrame:
    """Sum each measure per group. Raw key values form the groups (NULL is a group); a group
    whose values are all NULL sums to NULL and one NaN makes the sum NaN. Integer measures sum
    as bigint. The aggregate combines map-side, so a hot group costs no more than a cold one."""
    return df.groupBy(*keys).agg(*[F.sum(m).alias(alias) for m, alias in measures])


def profit_order(keys: tuple[str, ...] = ("region", "category"), by: str = "Total_Profit") -> list[Column]:
    """Highest ``by`` first (NaN sorts above every number, NULL last), ties by the keys, NULL last."""
    return [F.desc_nulls_last(by), *[F.asc_nulls_last(k) for k in keys]]


def order_by_profit(summary: DataFrame, keys: tuple[str, ...] = ("region", "category")) -> DataFrame:
    return summary.orderBy(*profit_order(keys))


def top_profit_groups(summary: DataFrame, k: int = 20, keys: tuple[str, ...] = ("region", "category")) -> DataFrame:
    """The ``k`` groups with the highest total profit, with their rank (1..k).

    ``orderBy().limit()`` plans as a per-partition top-k (TakeOrderedAndProject); the rank is then
    numbered over at most ``k`` rows."""
    top = summary.orderBy(*profit_order(keys)).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*profit_order(keys))).cast("int").alias("rank"), "*")


def parse_dates(df: DataFrame, columns: tuple[str, ...] = ("order_date", "ship_date")) -> DataFrame:
    """Replace month/day/year text columns by dates; invalid or missing text gives NULL."""
    return df.withColumns({c: parse_mdy(c) for c in columns})


def invalid_dates(df: DataFrame, order_col: str = "order_date", ship_col: str = "ship_date") -> DataFrame:
    """Rows whose order or ship date text is present but not a valid date, with ``bad_field``."""
    bad_o, bad_s = is_bad_mdy(order_col), is_bad_mdy(ship_col)
    which = (F.when(bad_o & bad_s, "both").when(bad_o, order_col).when(bad_s, ship_col))
    return df.withColumn("bad_field", which).where(F.col("bad_field").isNotNull())


def monthly_by_region(df: DataFrame) -> DataFrame:
    """Sales, profit and rows per region and order month (first day of the parsed order date)."""
    month = F.trunc(parse_mdy("order_date"), "month")
    return (df.groupBy("region", month.alias("month"))
            .agg(F.sum("sales").alias("Total_Sales"), F.sum("profit").alias("Total_Profit"),
                 F.count(F.lit(1)).alias("n_rows")))


def profit_quartiles(df: DataFrame, group: str = "region", value: str = "profit",
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles per group over values that are neither NULL nor
    NaN (Greenwald-Khanna sketches merged across partitions; rank error about n / accuracy)."""
    v = F.col(value)
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (df.where(v.isNotNull() & ~F.isnan(v)).groupBy(group)
            .agg(F.count(v).alias("n"), q.alias("q"))
            .select(group, "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")))


def preview(df: DataFrame, n: int = 10, order_by: str = "row_id") -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a per-partition top-k, not a sort of the table)."""
    return df.orderBy(F.asc_nulls_last(order_by)).limit(n)
