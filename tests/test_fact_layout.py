"""The fact is laid out while its lines are still narrow."""

import datetime as dt

import pytest

from emporia.plans import build
from emporia.plans.build import Warehouse
from emporia.sources.raw import RAW_SCHEMAS

LOADED = dt.datetime(2020, 2, 1)
# all of these shops, people and prices are made up for the test
ROWS = {
    "order_lines": [(n, i, f"{n % 12 + 1}/5/{2018 + n % 3}", None, n % 4, n % 2, i, "2", "USD", LOADED) for n in range(1, 21) for i in (1, 2, 3)],
    "shoppers": [(k, "Male", f"Shopper {k}", "Town", "TX", "Texas", "01234", "United States", "North America", "1/2/1980") for k in (1, 2, 3)],
    "products": [(k, f"Thing {k}", "Maker", "Red", "$1.00 ", f"${k}.50 ", 100 + k, "Small things", 1, f"Things {k % 2}") for k in (1, 2)],
    "stores": [(0, "Online", "Online", None, "1/1/2010"), (1, "Italy", "Lazio", "900", "1/1/2012")],
    "exchange_rates": [("1/5/2018", "USD", "1.0")],
}


@pytest.fixture
def root(spark, tmp_path):
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_lines_are_shuffled_before_they_get_their_many_columns(spark, root):
    plan = Warehouse(spark, root).laid_fact._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("RepartitionByExpression"):]
    assert "sale_key" not in below and "revenue_usd" not in below and "md5(" not in below


def test_the_layout_of_a_large_catalogue_gives_the_same_fact(spark, root, monkeypatch):
    few = sorted(map(str, Warehouse(spark, root).laid_fact.collect()))
    monkeypatch.setattr(build, "MAX_BROADCAST_PRODUCTS", 0)
    assert len(few) == 40  # product 3 has no price
    assert sorted(map(str, Warehouse(spark, root).laid_fact.collect())) == few
