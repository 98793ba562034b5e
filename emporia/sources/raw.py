"""Declared schemas of the six raw retail tables and their readers.

The raw tables arrive as their loaders deliver them: dates, prices, areas,
quantities and rates are still text. Reading always uses these declared
schemas, never inference, so a drifted file fails loudly instead of silently
changing types.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

S, L, I = T.StringType(), T.LongType(), T.IntegerType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "order_lines": T.StructType([
        T.StructField("order_number", L), T.StructField("line_item", I),
        T.StructField("order_date", S), T.StructField("delivery_date", S),
        T.StructField("customer_key", L), T.StructField("store_key", L),
        T.StructField("product_key", L), T.StructField("quantity", S),
        T.StructField("currency_code", S),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    "shoppers": T.StructType([
        T.StructField("customer_key", L), T.StructField("gender", S),
        T.StructField("name", S), T.StructField("city", S),
        T.StructField("state_code", S), T.StructField("state", S),
        T.StructField("zip_code", S), T.StructField("country", S),
        T.StructField("continent", S), T.StructField("birthday", S),
    ]),
    "products": T.StructType([
        T.StructField("product_key", L), T.StructField("product_name", S),
        T.StructField("brand", S), T.StructField("color", S),
        T.StructField("unit_cost_usd", S), T.StructField("unit_price_usd", S),
        T.StructField("subcategory_key", I), T.StructField("subcategory", S),
        T.StructField("category_key", I), T.StructField("category", S),
    ]),
    "stores": T.StructType([
        T.StructField("store_key", L), T.StructField("country", S),
        T.StructField("state", S), T.StructField("square_meters", S),
        T.StructField("open_date", S),
    ]),
    "exchange_rates": T.StructType([
        T.StructField("Date", S), T.StructField("Currency", S),
        T.StructField("Exchange", S),
    ]),
    "data_dict": T.StructType([
        T.StructField("Table", S), T.StructField("Field", S),
        T.StructField("Description", S),
    ]),
}

RAW_TABLES = tuple(RAW_SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table from ``root`` with its declared schema.

    ``fmt`` may be ``parquet`` (``root/name.parquet``), ``csv`` (headered
    files under ``root/name.csv``) or ``table`` (``root`` is a catalog
    namespace and ``name`` a table in it).
    """
    schema = RAW_SCHEMAS[name]
    if fmt == "table":
        return spark.read.table(f"{root}.{name}").select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])
    if fmt == "csv":
        return spark.read.schema(schema).option("header", True).csv(f"{root.rstrip('/')}/{name}.csv")
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_sources(spark: SparkSession, root: str, names=RAW_TABLES, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read the named raw tables, skipping any that does not exist."""
    out: dict[str, DataFrame] = {}
    for name in names:
        try:
            df = read_raw(spark, root, name, fmt)
            df.schema  # resolves the path now, so a missing table is skipped here
            out[name] = df
        except AnalysisException:
            continue
    return out


def load_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per loaded table: its name, row count and column count.

    The counts of all tables are computed in one job by a union of per-table
    partial aggregates, never one driver round trip per table.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in tables.items()
    ]
    if not parts:
        spark = SparkSession.getActiveSession()
        return spark.createDataFrame([], "table_name string, row_count bigint, column_count int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_raw_sources(spark: SparkSession, root: str) -> DataFrame:
    """Read the six raw tables with declared schemas and report what loaded."""
    return load_summary(read_sources(spark, root))


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored file of the raw tables: its name, size and rows, files without rows included.

    Names and sizes come from the listing and row counts from the file
    footers, so no contents are read. Missing tables give no rows.
    """
    reports = []
    for name, df in read_sources(spark, root).items():
        found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
                 .load(table_path(root, name)).select("_metadata.file_path", "_metadata.file_name", "_metadata.file_size"))
        rows = df.groupBy("_metadata.file_path").agg(F.count(F.lit(1)).alias("row_count"))
        reports.append(found.join(rows, "file_path", "left").select(
            F.lit(name).alias("table_name"), "file_name", F.col("file_size").alias("file_bytes"),
            F.coalesce("row_count", F.lit(0)).alias("row_count")))
    if not reports:
        return spark.createDataFrame([], "table_name string, file_name string, file_bytes bigint, row_count bigint")
    return reduce(DataFrame.unionByName, reports)
