"""Sales operators on rows built here: dates, sums with NaN and NULL, ordering and quartiles."""

import datetime as dt
import math

from millrace.operators import sales

SCHEMA = ("row_id bigint, order_date string, ship_date string, region string, category string, "
          "sales double, profit double, quantity int")


def test_month_day_year_parsing(spark):
    df = spark.createDataFrame([(1, "7/5/2024", "07/05/2024"), (2, "02/30/2025", "13/45/2024"),
                                (3, "2024-03-05", ""), (4, None, "N/A"), (5, "12/31/2025", "1/1/2026")],
                               "row_id bigint, order_date string, ship_date string")
    got = {r.row_id: (r.order_date, r.ship_date) for r in sales.parse_dates(df).collect()}
    assert got[1] == (dt.date(2024, 7, 5), dt.date(2024, 7, 5))
    assert got[2] == (None, None) and got[3] == (None, None) and got[4] == (None, None)
    assert got[5] == (dt.date(2025, 12, 31), dt.date(2026, 1, 1))
    bad = {r.row_id: r.bad_field for r in sales.invalid_dates(df).collect()}
    assert bad == {2: "both", 3: "both", 4: "ship_date"}


def test_group_sums_raw_keys_nan_and_null(spark):
    rows = [(1, "", "", "West", "Toys", 1.0, 2.0, 3), (2, "", "", "West ", "Toys", None, float("nan"), None),
            (3, "", "", None, "Toys", None, None, None), (4, "", "", "West", "Toys", 2.0, -1.0, 1)]
    got = {(r.region, r.category): r for r in sales.group_sums(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[("West", "Toys")].Total_Quantity == 4 and got[("West", "Toys")].Total_Profit == 1.0
    assert math.isnan(got[("West ", "Toys")].Total_Profit) and got[("West ", "Toys")].Total_Sales is None
    assert got[(None, "Toys")].Total_Sales is None


def test_profit_order_nan_first_null_last_ties_by_keys(spark):
    rows = [("b", "x", 5.0), ("a", "y", 5.0), (None, "z", 5.0), ("c", "x", float("nan")), ("d", "x", None),
            ("e", "x", 9.0)]
    df = spark.createDataFrame(rows, "region string, category string, Total_Profit double")
    top = sales.top_profit_groups(df, k=5).collect()
    assert [r.region for r in top] == ["c", "e", "a", "b", None]
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]


def test_quartiles_skip_nan_and_null(spark):
    rows = [("r", float(v)) for v in range(1, 101)] + [("r", float("nan")), ("r", None)]
    out = sales.profit_quartiles(spark.createDataFrame(rows, "region string, profit double")).collect()[0]
    assert out.n == 100 and out.p25 == 25.0 and out.p50 == 50.0 and out.p75 == 75.0
