"""Assemble the warehouse relations from a folder of raw tables.

``Warehouse`` reads the raw tables once (lazily) and exposes the staged
views, the priced lines, the fact and the dimensions as lazy DataFrames, so
one query plan covers raw scan to result and Catalyst prunes what is unused.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import exprs as X
from emporia.operators.joins import coded, decoded, hot_keys, salted_left_join
from emporia.plans import lines as L
from emporia.plans import marts as M
from emporia.plans import staging as S
from emporia.session import scratch_path
from emporia.sources import sinks
from emporia.sources.raw import read_raw


#: Up to so many products are broadcast, about 100 MB.
MAX_BROADCAST_PRODUCTS = 500_000

#: What the reports read of a line of the fact.
REPORT_COLUMNS = [
    "order_number", "order_date", "order_month", "order_year", "customer_key", "store_key", "product_key",
    "product_name", "category", "store_country", "store_state", "store_type", "channel", "quantity", "revenue_usd",
    "cost_usd", "profit_usd", "margin_pct",
]


class Warehouse:
    """Lazy relations of the retail warehouse over the raw tables at ``root``."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.as_of = as_of or S.DEFAULT_AS_OF
        self.fmt = fmt

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name, self.fmt)

    # staged views -----------------------------------------------------------
    @cached_property
    def stg_sales(self) -> DataFrame:
        return S.stage_sales(self.raw("order_lines"))

    @cached_property
    def stg_customers(self) -> DataFrame:
        return S.stage_customers(self.raw("shoppers"), self.as_of)

    @cached_property
    def stg_products_exact(self) -> DataFrame:
        return S.stage_products(self.raw("products"), keep_exact=True)

    @property
    def stg_products(self) -> DataFrame:
        return self.stg_products_exact.drop("_cost_dec", "_price_dec")

    @cached_property
    def stg_stores(self) -> DataFrame:
        return S.stage_stores(self.raw("stores"), self.as_of)

    @cached_property
    def stg_rates_exact(self) -> DataFrame:
        return S.stage_exchange_rates(self.raw("exchange_rates"), keep_exact=True)

    @property
    def stg_exchange_rates(self) -> DataFrame:
        return self.stg_rates_exact.drop("rate_dec")

    # lines and marts --------------------------------------------------------
    @cached_property
    def lines_exact(self) -> DataFrame:
        return L.sales_lines(self.stg_sales, self.stg_products_exact, self.stg_rates_exact, keep_exact=True)

    @property
    def sales_lines(self) -> DataFrame:
        return self.lines_exact.select(*L.SALES_LINE_COLUMNS)

    @cached_property
    def list_price_lines(self) -> DataFrame:
        return L.list_price_lines(self.stg_sales, self.stg_products_exact)

    @cached_property
    def hot_customers(self) -> list:
        return hot_keys(self.raw("order_lines").select("customer_key"), "customer_key")

    @cached_property
    def _few_products(self) -> bool:
        return self.raw("products").count() <= MAX_BROADCAST_PRODUCTS

    def _described(self, customers: DataFrame) -> DataFrame:
        """Staged lines with the columns of their ``customers``, without what follows from other columns."""
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
        return salted_left_join(self.stg_sales.drop(*S.named_by()), customers, "customer_key", self.hot_customers, parts)

    @property
    def _joined_products(self) -> DataFrame:
        """Few products are broadcast, so the lines that join them stay where they are."""
        return F.broadcast(self.stg_products_exact) if self._few_products else self.stg_products_exact

    def priced(self, lines: DataFrame) -> DataFrame:
        """Typed lines with their dollar amounts, those without revenue included."""
        return L.priced_lines(lines, self._joined_products, self.stg_rates_exact)

    def _fact_of(self, described: DataFrame) -> DataFrame:
        """The fact of described lines."""
        lines = L.sales_lines(described.withColumns(S.named_by()), self._joined_products, self.stg_rates_exact, keep=M.CUSTOMER_ATTRIBUTES)
        return M.with_stores(lines, self.stg_stores).select(*M.FACT_COLUMNS)

    @cached_property
    def sales_fact(self) -> DataFrame:
        return self._fact_of(self._described(M.customer_attributes(self.stg_customers)))

    @property
    def laid_fact(self) -> DataFrame:
        """The fact laid out by order date and category.

        The lines are laid out before they get their many columns, so little
        is shuffled and sorted; with too many products to broadcast, after it.
        """
        if not self._few_products:
            return sinks.clustered(self.sales_fact)
        shelf = self.stg_products_exact.groupBy("product_key").agg(F.min("category").alias("_category"))
        customers, groups = coded(M.customer_attributes(self.stg_customers), M.CUSTOMER_GROUPS)
        laid = sinks.clustered(self._described(customers).join(F.broadcast(shelf), "product_key", "left"), "_category")
        return self._fact_of(decoded(laid.drop("_category"), groups))

    def store_fact(self, location: str) -> DataFrame:
        """Write the fact to ``location``; it and all that builds on it read the stored rows from then on."""
        sinks.write_fact(self.laid_fact, location)
        return self._build_on(sinks.read_table(self.spark, location, M.FACT_COLUMNS))

    def keep_report_lines(self, columns: Sequence[str] = REPORT_COLUMNS) -> DataFrame:
        """Write the ``columns`` that reports read of the fact's lines to a scratch folder; all that builds on the fact reads them from then on.

        Reports read every line several times, but neither its customer's
        attributes nor its key, and in any order. So nothing but the search
        for the newest copies is shuffled.
        """
        lines = L.sales_lines(self.stg_sales, self._joined_products, self.stg_rates_exact)
        path = scratch_path(self.spark, "report-lines")
        M.with_stores(lines, self.stg_stores).select(*columns).write.option("compression", "zstd").parquet(path)
        return self._build_on(self.spark.read.parquet(path))

    def _build_on(self, stored: DataFrame) -> DataFrame:
        """Take ``stored`` lines as the fact and for the dimensions."""
        self.sales_fact = stored
        exact = {"_rev": "revenue_usd", "_cost": "cost_usd", "_profit": "profit_usd"}
        own = [c for c in L.SALES_LINE_COLUMNS if c in stored.columns]
        self.lines_exact = stored.select(*own, *[F.col(c).cast(X.CENTS).alias(k) for k, c in exact.items() if c in stored.columns])
        return stored

    def dim_customer(self, best_high: bool = False) -> DataFrame:
        return M.dim_customer(self.stg_customers, self.lines_exact, self.as_of, best_high)

    @cached_property
    def dim_product(self) -> DataFrame:
        return M.dim_product(self.stg_products, self.lines_exact)

    @cached_property
    def dim_store(self) -> DataFrame:
        return M.dim_store(self.stg_stores, self.lines_exact)

    def dim_date(self, start=dt.date(2015, 1, 1), end=dt.date(2022, 12, 31)) -> DataFrame:
        return M.dim_date(M.date_spine(self.spark, start, end), self.as_of)

    @cached_property
    def executive_summary(self) -> DataFrame:
        return M.executive_summary(self.sales_fact)
