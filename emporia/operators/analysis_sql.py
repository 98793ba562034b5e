"""DuckDB SQL for the business KPIs, over the raw tables as views."""

from emporia.plans.warehouse_sql import BASE_CTES

REVENUE_BY_CATEGORY_SQL = f"""WITH {BASE_CTES}
SELECT category, CAST(sum(revenue_usd::DECIMAL(18,2)) AS DOUBLE) AS revenue,
       CAST(sum(profit_usd::DECIMAL(18,2)) AS DOUBLE) AS profit,
       CAST(round(avg(margin_pct::DECIMAL(18,2))::DECIMAL(18,6), 2) AS DOUBLE) AS avg_margin,
       count(DISTINCT order_number) AS orders, CAST(sum(quantity) AS BIGINT) AS units
FROM sales_lines GROUP BY category"""

CHANNEL_SPLIT_SQL = f"""WITH {BASE_CTES}
SELECT channel, CAST(sum(revenue_usd::DECIMAL(18,2)) AS DOUBLE) AS revenue, count(DISTINCT order_number) AS orders,
       CAST(round((sum(revenue_usd::DECIMAL(18,2)) / count(DISTINCT order_number))::DECIMAL(18,6), 2) AS DOUBLE)
         AS avg_order_value
FROM sales_lines GROUP BY channel"""

REVENUE_BY_YEAR_SQL = f"""WITH {BASE_CTES}
SELECT order_year AS year, CAST(sum(revenue_usd::DECIMAL(18,2)) AS DOUBLE) AS revenue,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers
FROM sales_fact GROUP BY order_year"""

REVENUE_BY_COUNTRY_SQL = f"""WITH {BASE_CTES}
SELECT store_country AS country, CAST(sum(revenue_usd::DECIMAL(18,2)) AS DOUBLE) AS revenue,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
       CAST(round(avg(margin_pct::DECIMAL(18,2))::DECIMAL(18,6), 2) AS DOUBLE) AS avg_margin
FROM sales_fact GROUP BY store_country"""

OVERALL_KPIS_SQL = f"""WITH {BASE_CTES}
SELECT count(DISTINCT order_number) AS total_orders,
       CAST(sum(revenue_usd::DECIMAL(18,2)) AS DOUBLE) AS total_revenue,
       CAST(sum(profit_usd::DECIMAL(18,2)) AS DOUBLE) AS total_profit,
       CAST(round(avg(margin_pct::DECIMAL(18,2))::DECIMAL(18,6), 2) AS DOUBLE) AS avg_margin_pct,
       CAST(sum(quantity) AS BIGINT) AS total_units, count(DISTINCT customer_key) AS unique_customers,
       CAST(round((sum(revenue_usd::DECIMAL(18,2)) / count(DISTINCT order_number))::DECIMAL(18,6), 2) AS DOUBLE)
         AS avg_order_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM sales_fact"""

FX_GAPS_SQL = f"""WITH {BASE_CTES}
SELECT order_date, currency_code, count(*) AS lines, CAST(sum(revenue_usd::DECIMAL(18,2)) AS DOUBLE) AS revenue_usd
FROM sales_lines WHERE fx_rate_missing_flag GROUP BY order_date, currency_code"""
