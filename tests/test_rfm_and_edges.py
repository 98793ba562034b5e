"""Hand-built edge rows for the warehouse: RFM rules, ABC classes, stores, rates."""

import datetime as dt

from pyspark.sql import functions as F

from emporia.plans import marts as M
from emporia.plans.lines import sales_lines
from emporia.plans.staging import stage_customers, stage_exchange_rates, stage_products, stage_sales, \
    stage_stores
from emporia.sources.raw import RAW_SCHEMAS

EXPECTED_SEGMENT_COUNTS = {"Champions": 8, "Loyal": 19, "Potential Loyalist": 33, "New Customer": 10,
                           "At Risk": 18, "Cannot Lose Them": 0, "Lost": 8, "Hibernating": 17,
                           "Needs Attention": 12}


def test_all_125_score_triples_reach_the_documented_segments(spark):
    triples = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(triples, "r_score int, f_score int, m_score int")
    got = {r["s"]: r["count"] for r in df.select(M.rfm_segment().alias("s")).groupBy("s").count().collect()}
    assert {k: got.get(k, 0) for k in EXPECTED_SEGMENT_COUNTS} == EXPECTED_SEGMENT_COUNTS
    swapped = {r["s"]: r["count"] for r in df.select(M.rfm_segment(True).alias("s")).groupBy("s").count().collect()}
    assert swapped.get("Cannot Lose Them", 0) > 0


def _edge_tables(spark):
    sales = [  # made-up order lines for the test
        (1, 1, "1/5/2019", None, 1, 1, 1, "1", "EUR", dt.datetime(2019, 1, 5)),
        (1, 2, "01/05/2019", None, 1, 1, 2, "2", "EUR", dt.datetime(2019, 1, 5)),
        (2, 1, "3/5/2019", "3/4/2019", 1, 1, 2, "1", "GBP", dt.datetime(2019, 3, 5)),
        (3, 1, "3/5/2019", "3/8/2019", 2, 0, 2, "3", "USD", dt.datetime(2019, 3, 5)),
        (4, 1, "3/5/2019", None, 1, 1, 2, "1", "CAD", dt.datetime(2019, 3, 5)),
        (5, 1, "3/5/2019", None, 1, 1, 4, "1", "USD", dt.datetime(2019, 3, 5)),
        (6, 1, "3/5/2019", None, 1, 1, 99, "1", "USD", dt.datetime(2019, 3, 5)),
        (None, 1, "3/5/2019", None, 1, 1, 2, "1", "USD", dt.datetime(2019, 3, 5)),
        # an older copy of line (1, 2) with another quantity loses to the newer one
        (1, 2, "01/05/2019", None, 1, 1, 2, "5", "EUR", dt.datetime(2019, 1, 4)),
    ]
    products = [
        (1, "Big Laptop", "B", "Black", "$600.00 ", "$1,299.00 ", 401, "Laptops", 4, "Computers"),
        (2, "Small Speaker", "B", "Red", "$6.62 ", "$12.99 ", 201, "Speakers", 2, "Audio"),
        (3, "Unsold Cable", "B", "Red", "$1.00", "$5.00", 201, "Speakers", 2, "Audio"),
        (4, "Free Sample", "B", "Red", "$1.00", "$0.00", 201, "Speakers", 2, "Audio"),
    ]
    customers = [  # made-up customers for the test
        (1, "female", "Ann A", "Town", None, "State", "1", "Germany", "Europe", "12/31/1986"),
        (2, "Male", "Bob B", "Town", "NA", "State", "2", "Germany", "Europe", "bad"),
        (3, "Male", "Cid C", "Town", "BE", "State", "3", "Germany", "Europe", "1/1/1987"),
    ]
    stores = [(0, "Online", "Online", None, "1/1/2010"), (1, "Germany", "Berlin", "500", "1/1/2010"),
              (2, "France", "Paris", None, "1/1/2010")]
    rates = [("1/5/2019", "EUR", "0.8"), ("1/5/2019", "EUR", "0.75"), ("3/5/2019", "CAD", "0"),
             ("3/5/2019", "USD", "1.0")]
    def mk(rows, name):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    return (mk(sales, "order_lines"), mk(products, "products"), mk(customers, "shoppers"),
            mk(stores, "stores"), mk(rates, "exchange_rates"))


AS_OF = dt.date(2021, 3, 1)


def _build(spark):
    sales, products, customers, stores, rates = _edge_tables(spark)
    prods = stage_products(products, keep_exact=True)
    lines = sales_lines(stage_sales(sales), prods, stage_exchange_rates(rates, keep_exact=True), keep_exact=True)
    cust = stage_customers(customers, AS_OF)
    st = stage_stores(stores, AS_OF)
    return lines, prods.drop("_cost_dec", "_price_dec"), cust, st


def test_priced_lines_and_fact(spark):
    lines, prods, cust, st = _build(spark)
    fact = M.sales_fact(lines, cust, st)
    rows = {(r.order_number, r.line_item): r for r in fact.collect()}
    assert set(rows) == {(1, 1), (1, 2), (2, 1), (3, 1)}
    r = rows[(1, 1)]
    assert (r.revenue_usd, r.cost_usd, r.profit_usd, r.margin_pct) == (1623.75, 750.0, 873.75, 53.81)
    assert r.sale_key == "ea66c06c1e1c05fa9f1aa39d98dc5bc1"
    r = rows[(1, 2)]
    assert (r.revenue_usd, r.cost_usd, r.profit_usd, r.margin_pct, r.quantity) == (32.48, 16.55, 15.93, 49.05, 2)
    r = rows[(2, 1)]
    assert (r.revenue_usd, r.fx_rate_missing_flag, r.delivery_speed_band) == (12.99, True, "Negative (Error)")
    r = rows[(3, 1)]
    assert (r.revenue_usd, r.fx_rate_missing_flag, r.delivery_speed_band) == (38.97, False, "Fast (≤3 days)")
    assert round(sum(x.revenue_usd for x in rows.values()), 2) == 1708.19


def test_dimensions(spark):
    lines, prods, cust, st = _build(spark)
    c = {r.customer_key: r for r in M.dim_customer(cust, lines, AS_OF).collect()}
    assert (c[1].gender, c[1].customer_age_years, c[1].age_band, c[1].total_orders,
            c[1].avg_order_value_usd) == ("Female", 35, "35-49", 2, 834.61)
    assert (c[2].customer_age_years, c[2].age_band) == (None, "65+")
    assert (c[3].age_band, c[3].has_orders, c[3].total_revenue_usd, c[3].rfm_segment) == \
        ("Under 35", False, None, None)
    raw_cust = cust.select("customer_key", "state_code").collect()
    assert {r.customer_key: r.state_code for r in raw_cust} == {1: "UNKNOWN", 2: "NA", 3: "BE"}
    p = {r.product_key: r for r in M.dim_product(prods, lines).collect()}
    assert (p[1].unit_price_usd, p[1].cumulative_revenue_pct, p[1].abc_class) == (1299.0, 95.06, "C — Tail (10%)")
    assert (p[2].list_margin_pct, p[2].cumulative_revenue_pct) == (49.04, 100.0)
    assert (p[3].total_revenue_usd, p[3].abc_class, p[3].cumulative_revenue_pct) == (0.0, "C — Tail (10%)", None)
    assert p[4].list_margin_pct is None
    s = {r.store_key: r for r in M.dim_store(st, lines).collect()}
    assert (s[0].total_revenue_usd, s[0].annualized_revenue_usd, s[0].revenue_rank) == (38.97, None, 3)
    assert (s[1].size_band, s[1].total_revenue_usd, s[1].annualized_revenue_usd, s[1].revenue_per_sqm,
            s[1].revenue_rank) == ("Medium (500-1000 sqm)", 1669.22, 10326.53, 20.65, 2)
    assert (s[2].size_band, s[2].total_revenue_usd, s[2].revenue_rank) == ("XLarge (1500+ sqm)", None, 1)


def test_summary_bridges_gaps_but_calendar_growth_does_not(spark):
    from emporia.operators.measures import calendar_mom

    lines, prods, cust, st = _build(spark)
    fact = M.sales_fact(lines, cust, st)
    summary = M.executive_summary(fact).where(
        (F.col("month_start") == dt.date(2019, 3, 1)) & (F.col("category") == "Audio")
        & (F.col("channel") == "In-Store")).collect()
    assert summary[0].mom_growth_pct == -60.01
    mom = calendar_mom(fact).where((F.col("month_start") == dt.date(2019, 3, 1))
                                   & (F.col("store_country") == "Germany")).collect()
    assert mom[0].mom_growth_ratio == 0.0 and mom[0].prior_month_revenue is None
