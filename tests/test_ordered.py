"""Distributed global ordering against plain single-partition windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from emporia.operators import ordered


def test_global_order_matches_window_with_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", 50)
    rnd = random.Random(3)
    rows = [(k, rnd.choice([None, 1, 2, 2, 3, 5, 8]), rnd.randint(0, 9)) for k in range(1, 1200)]
    df = spark.createDataFrame(rows, "key long, metric int, amount int") \
        .withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    got = ordered.global_order(df, [("metric", False, True)], "key", value="amount", prefix="_o")
    w = Window.orderBy(F.desc_nulls_last("metric"), "key")
    want = df.select("key", F.row_number().over(w).alias("rn"),
                     F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    a = {r["key"]: (r["_orn"], r["_orunning"]) for r in got.collect()}
    b = {r["key"]: (r["rn"], r["run"]) for r in want.collect()}
    assert a == b


def test_ntile_from_position_equals_ntile(spark):
    for n in range(1, 41):
        df = spark.range(1, n + 1).withColumnRenamed("id", "rn").withColumn("n", F.lit(n))
        got = df.select(ordered.ntile_from_position("rn", "n").alias("q"),
                        F.ntile(5).over(Window.orderBy("rn")).alias("want")).collect()
        assert all(r["q"] == r["want"] for r in got), n
