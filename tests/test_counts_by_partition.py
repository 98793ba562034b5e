"""Distinct counts reduce a line's copies where they arise, and are exact."""

import datetime as dt
from emporia.operators.measures import dashboard_cube

JAN, FEB = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
COLUMNS = ("order_number long, order_month date, order_year int, customer_key long, store_type string, store_country string, store_state string, "
           "category string, product_name string, quantity int, revenue_usd double, profit_usd double, margin_pct double")
# made up for the test: order 1 has two lines, and customer 7 both orders of January
LINES = [(1, JAN, 2020, 7, "Physical", "Italy", "Lazio", "Games", "Chess", 1, 10.0, 5.0, 50.0),
         (1, JAN, 2020, 7, "Physical", "Italy", "Lazio", "Games", "Go", 2, 20.0, 5.0, 25.0),
         (2, JAN, 2020, 7, "Online", "Online", "Online", "Games", "Chess", 1, 10.0, 5.0, 50.0),
         (3, FEB, 2020, None, "Physical", "Italy", "Lazio", None, "Chess", 1, 10.0, 5.0, 50.0)]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_the_cube_copies_only_sums(spark):
    cube = dashboard_cube(spark.createDataFrame(LINES, COLUMNS))
    total = cube.where("all_years AND all_countries AND all_categories").first()
    assert (total.revenue, total.orders, total.customers) == (50.0, 3, 1)
    unknown = cube.where("NOT all_categories AND category IS NULL AND all_years AND all_countries").first()
    assert (unknown.orders, unknown.customers) == (1, 0)
    assert _plan(cube).count("Expand") == 1
