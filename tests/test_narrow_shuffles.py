"""Few bytes a sales line are shuffled on its way to the fact and the summary."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporia.operators import joins
from emporia.operators.reconcile import quarantine_sales_lines
from emporia.plans import staging
from emporia.plans.build import Warehouse
from emporia.plans.marts import executive_summary, product_metrics
from test_fact_layout import root as root

# made up for the test: line (1, 1) came three times, and two lines have no number
COPIES = [(1, 1, 5, "a"), (1, 1, 7, None), (1, 1, 7, "b"), (1, 2, None, "c"), (None, 2, 1, "d"), (None, 2, 2, "e"), (2, 1, 1, "f")]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("most", [0, 100])
def test_only_repeated_rows_are_compared(spark, monkeypatch, most):
    monkeypatch.setattr(joins, "MAX_BROADCAST_REPEATS", most)
    newest = staging.latest_copy(spark.createDataFrame(COPIES, "k long, i int, at int, v string"), ["k", "i"], ["at"], ["v"])
    assert {tuple(r) for r in newest.collect()} == {(1, 1, 7, "b"), (1, 2, None, "c"), (None, 2, 2, "e"), (2, 1, 1, "f")}
    assert ("LeftAnti" in _plan(newest)) == (most > 0)


@pytest.mark.parametrize("most", [1, 100])
def test_codes_stand_for_combinations_of_texts(spark, monkeypatch, most):
    monkeypatch.setattr(joins, "MAX_CODES", most)
    rows = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, None, None), (4, "b", "c")], "k int, x string, y string")
    short, codes = joins.coded(rows, ["x", "y"])
    assert short.columns == (["k", "_code"] if most > 1 else ["k", "x", "y"])
    assert sorted(joins.decoded(short, codes).select("k", "x", "y").collect()) == sorted(rows.collect())


def test_lines_are_laid_out_and_counted_without_repeated_texts(spark, root):
    fact = Warehouse(spark, root).laid_fact
    plan = _plan(fact)
    assert "_code" in plan[plan.index("RepartitionByExpression"):]
    assert fact.where(F.col("customer_country") == "United States").count() == 30
    assert fact.where("customer_key = 0 AND gender IS NULL AND customer_name IS NULL").count() == 10
    plan = _plan(executive_summary(fact))
    assert "store_country" not in next(line for line in plan.splitlines() if "Aggregate [_code" in line)


def test_products_sum_amounts_apart_from_orders(spark):
    lines = spark.createDataFrame([(1, 5, 2, 1, 1), (1, 5, 3, 1, 1), (1, 6, 1, 1, 1), (None, 7, 1, 1, 1)],
                                  "product_key long, order_number long, _rev int, _profit int, quantity int")
    found = product_metrics(lines)
    assert {(r.product_key, r._rev_total, r.total_orders) for r in found.collect()} == {(1, 6, 2), (None, 1, 1)}
    assert not any("order_number" in line and "_rev" in line for line in _plan(found).splitlines() if "Aggregate" in line)


def test_quarantine_judges_lines_where_they_lie(spark, root):
    w = Warehouse(spark, root)
    found = quarantine_sales_lines(w.raw("order_lines"), w.priced, w.stg_products, w.stg_customers, w.stg_stores)
    assert {(r.reason, r.in_fact, r["count"]) for r in found.groupBy("reason", "in_fact").count().collect()} == {
        ("unknown_product", False, 20), ("unknown_customer", True, 10)}
    plan = _plan(found)
    assert plan.count("strategy=broadcast") >= 6 and "_salt" not in plan
