"""DuckDB SQL for the customer, dashboard and reconciliation reports, over the raw tables as views."""

from emporia.plans.warehouse_sql import BASE_CTES

BOUGHT_TOGETHER_SQL = f"""WITH {BASE_CTES},
held AS (SELECT DISTINCT order_number, product_key, product_name FROM sales_fact),
sold AS (SELECT product_key, any_value(product_name) AS name, count(*) AS orders FROM held GROUP BY product_key)
SELECT a.product_key AS product_a, b.product_key AS product_b, any_value(sa.name) AS name_a, any_value(sb.name) AS name_b,
       count(*) AS orders_together, any_value(sa.orders) AS orders_a, any_value(sb.orders) AS orders_b,
       count(*) / any_value(sa.orders) AS confidence_ab, count(*) / any_value(sb.orders) AS confidence_ba,
       count(*) * (SELECT count(DISTINCT order_number) FROM held)::DOUBLE / (any_value(sa.orders) * any_value(sb.orders)) AS lift
FROM held a JOIN held b ON a.order_number = b.order_number AND a.product_key < b.product_key
JOIN sold sa ON sa.product_key = a.product_key JOIN sold sb ON sb.product_key = b.product_key
GROUP BY a.product_key, b.product_key"""

COHORT_RETENTION_SQL = f"""WITH {BASE_CTES},
dated AS (SELECT customer_key, order_month, revenue_usd::DECIMAL(18,2) AS usd FROM sales_fact WHERE order_date IS NOT NULL),
starts AS (SELECT customer_key, min(order_month) AS cohort_month FROM dated GROUP BY customer_key),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM starts GROUP BY cohort_month),
spine AS (SELECT cohort_month, cohort_size, unnest(range(0, datediff('month', cohort_month,
          (SELECT max(order_month) FROM dated)) + 1)) AS months_since FROM sizes),
seen AS (SELECT cohort_month, datediff('month', cohort_month, order_month) AS months_since,
         count(DISTINCT customer_key) AS active, sum(usd) AS usd FROM dated JOIN starts USING (customer_key) GROUP BY ALL)
SELECT cohort_month, CAST(months_since AS INT) AS months_since, cohort_size, coalesce(active, 0) AS active_customers,
       coalesce(active, 0) / cohort_size AS retention, CAST(coalesce(usd, 0) AS DOUBLE) AS revenue
FROM spine LEFT JOIN seen USING (cohort_month, months_since)"""

DASHBOARD_MATRICES_SQL = f"""WITH {BASE_CTES},
cells AS (SELECT strftime(order_month, '%Y-%m') AS m, * FROM sales_fact WHERE order_month IS NOT NULL)
SELECT 'month_category' AS matrix, m AS row_item, category AS column_item, CAST(sum(revenue_usd::DECIMAL(18,2)) AS DOUBLE) AS revenue
FROM cells GROUP BY m, category
UNION ALL SELECT 'store_month', store_key::VARCHAR, m, CAST(sum(revenue_usd::DECIMAL(18,2)) AS DOUBLE) FROM cells GROUP BY store_key, m
UNION ALL SELECT 'country_month', store_country, m, CAST(sum(revenue_usd::DECIMAL(18,2)) AS DOUBLE) FROM cells
GROUP BY store_country, m"""

DASHBOARD_CUBE_SQL = f"""WITH {BASE_CTES}
SELECT order_year, store_country, category, grouping(order_year) = 1 AS all_years, grouping(store_country) = 1 AS all_countries,
       grouping(category) = 1 AS all_categories, CAST(sum(revenue_usd::DECIMAL(18,2)) AS DOUBLE) AS revenue,
       CAST(sum(profit_usd::DECIMAL(18,2)) AS DOUBLE) AS gross_profit, gross_profit / revenue AS gross_margin_ratio,
       count(DISTINCT order_number) AS orders, CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT customer_key) AS customers,
       revenue / orders AS avg_order_value, revenue / nullif(customers, 0) AS revenue_per_customer
FROM sales_fact GROUP BY CUBE (order_year, store_country, category)"""

REVENUE_BRIDGE_SQL = f"""WITH {BASE_CTES},
listed AS (SELECT st.country AS store_country, s.quantity * p.unit_price_usd::DECIMAL(18,4) AS listed,
                  f.revenue_usd::DECIMAL(18,2) AS usd, f.sale_key IS NULL AS left_out
           FROM stg_sales s LEFT JOIN stg_products p ON s.product_key = p.product_key
           LEFT JOIN stg_stores st ON s.store_key = st.store_key LEFT JOIN sales_fact f ON f.sale_key = s.sale_key),
sums AS (SELECT store_country, count(*) AS lines, coalesce(sum(listed), 0) AS l, count(*) FILTER (left_out) AS excluded_lines,
                coalesce(sum(listed) FILTER (left_out), 0) AS x, coalesce(sum(usd), 0) AS u FROM listed GROUP BY store_country)
SELECT store_country, lines, CAST(round(l, 2) AS DOUBLE) AS list_revenue, excluded_lines,
       CAST(round(x, 2) AS DOUBLE) AS excluded_revenue, CAST(round(u - (l - x), 2) AS DOUBLE) AS conversion_effect,
       CAST(round(u, 2) AS DOUBLE) AS revenue_usd FROM sums"""
