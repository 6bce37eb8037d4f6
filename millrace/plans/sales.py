"""Sales jobs over the ``sales_records`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import sales
from millrace.plans.tables import read_table
from millrace.session import work_path
from millrace.sinks.files import write_quarantine


def sales_group_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales, profit and quantity per raw (region, category) group."""
    return sales.group_sums(read_table(spark, tables_dir, "sales_records"))


SALES_GROUP_SUMS_SQL = """
SELECT region, category, SUM(sales) AS Total_Sales, SUM(profit) AS Total_Profit,
       CAST(SUM(quantity) AS BIGINT) AS Total_Quantity
FROM sales_records GROUP BY region, category
"""


def sales_top_profit_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most profitable (region, category) groups with their rank."""
    return sales.top_profit_groups(sales_group_sums(spark, tables_dir), k=20)


SALES_TOP_PROFIT_GROUPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY Total_Profit DESC NULLS LAST, region ASC NULLS LAST,
                                        category ASC NULLS LAST) AS INTEGER) AS rank, *
FROM ({SALES_GROUP_SUMS_SQL}) g
QUALIFY rank <= 20
"""

# Month/day/year text to date in DuckDB: shape check, then a strict parse.
_MDY_SQL = ("CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END")


def sales_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order and ship dates as dates (NULL when not a valid month/day/year date)."""
    df = read_table(spark, tables_dir, "sales_records").select("row_id", "order_date", "ship_date")
    return sales.parse_dates(df)


SALES_DATE_PARSE_SQL = f"""
SELECT row_id, {_MDY_SQL.format(c='order_date')} AS order_date, {_MDY_SQL.format(c='ship_date')} AS ship_date
FROM sales_records
"""


def sales_invalid_dates(spark: SparkSession, tables_dir: str, dst: str | None = None) -> DataFrame:
    """Rows whose order or ship date text is present but invalid, with the bad field, written to a
    quarantine table."""
    df = read_table(spark, tables_dir, "sales_records").select("row_id", "order_date", "ship_date")
    return write_quarantine(sales.invalid_dates(df), dst or work_path(spark, "sales-quarantine"))


SALES_INVALID_DATES_SQL = f"""
SELECT row_id, order_date, ship_date,
       CASE WHEN bo AND bs THEN 'both' WHEN bo THEN 'order_date' ELSE 'ship_date' END AS bad_field
FROM (SELECT *, (order_date IS NOT NULL AND {_MDY_SQL.format(c='order_date')} IS NULL) AS bo,
                (ship_date IS NOT NULL AND {_MDY_SQL.format(c='ship_date')} IS NULL) AS bs
      FROM sales_records)
WHERE bo OR bs
"""


def sales_monthly_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, profit and rows per region and order month."""
    return sales.monthly_by_region(read_table(spark, tables_dir, "sales_records"))


SALES_MONTHLY_BY_REGION_SQL = f"""
SELECT region, CAST(date_trunc('month', {_MDY_SQL.format(c='order_date')}) AS DATE) AS month,
       SUM(sales) AS Total_Sales, SUM(profit) AS Total_Profit, COUNT(*) AS n_rows
FROM sales_records GROUP BY ALL
"""


def sales_profit_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate profit quartiles per raw region."""
    return sales.profit_quartiles(read_table(spark, tables_dir, "sales_records"))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sales rows with the smallest row id, values whole."""
    return sales.preview(read_table(spark, tables_dir, "sales_records"), 10)


PREVIEW_ROWS_SQL = "SELECT * FROM sales_records ORDER BY row_id LIMIT 10"


def repartition_write(spark: SparkSession, tables_dir: str, dst: str | None = None) -> DataFrame:
    """Write sales_records as Parquet spread evenly over eight files at a new destination; a
    second write to the same destination is refused and leaves it unchanged. Returns the
    destination read back."""
    from pyspark.errors import AnalysisException

    from millrace.session import work_path
    from millrace.sinks.files import repartition_write as spread

    dst = dst or work_path(spark, "sales-spread")
    df = read_table(spark, tables_dir, "sales_records")
    spread(df, dst, 8)
    try:
        spread(df, dst, 8)
    except AnalysisException:
        pass
    else:
        raise RuntimeError(f"second write to existing {dst} was not refused")
    return spark.read.parquet(dst)


REPARTITION_WRITE_SQL = "SELECT * FROM sales_records"
