"""emporia: retail sales analytics on Apache Spark.

Raw retail tables (sales lines, shoppers, products, stores, exchange rates)
are staged, priced in US dollars and shaped into a star schema; on top of the
marts sit business KPIs, dashboard measures, profiling and data-quality
reports, declarative data tests, revenue forecasts and anomaly scans. Every
operator is a plain ``DataFrame -> DataFrame`` function that Spark plans and
runs; Python workers are used only for the per-series model fits.
"""

__version__ = "0.1.0"
