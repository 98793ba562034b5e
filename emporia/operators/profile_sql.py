"""DuckDB SQL for some profiling reports, over the raw tables as views."""

INACTIVE_CUSTOMERS_SQL = """
WITH c AS (SELECT DISTINCT customer_key FROM shoppers WHERE customer_key IS NOT NULL),
     a AS (SELECT DISTINCT customer_key FROM order_lines WHERE customer_key IS NOT NULL)
SELECT (SELECT count(*) FROM c) AS total_customers, (SELECT count(*) FROM a) AS active_customers,
       (SELECT count(*) FROM c WHERE customer_key NOT IN (SELECT customer_key FROM a)) AS inactive_customers,
       (SELECT count(*) FROM c WHERE customer_key NOT IN (SELECT customer_key FROM a)) * 100.0
         / (SELECT count(*) FROM c) AS inactive_pct"""

VALUE_COUNTS_SQL = """
WITH v AS (
  SELECT 'shoppers.country' AS attribute, country AS value FROM shoppers
  UNION ALL SELECT 'shoppers.gender', gender FROM shoppers
  UNION ALL SELECT 'products.category', category FROM products
  UNION ALL SELECT 'stores.country', country FROM stores
  UNION ALL SELECT 'exchange_rates.Currency', "Currency" FROM exchange_rates)
SELECT attribute, value, count(*) AS count,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY attribute) AS share
FROM v WHERE value IS NOT NULL GROUP BY attribute, value"""

DUPLICATE_ROWS_SQL = """
SELECT 'order_lines' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS duplicate_rows FROM order_lines
UNION ALL SELECT 'shoppers', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers)) FROM shoppers
UNION ALL SELECT 'products', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) FROM products
UNION ALL SELECT 'stores', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stores)) FROM stores
UNION ALL SELECT 'exchange_rates', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM exchange_rates)) FROM exchange_rates
UNION ALL SELECT 'data_dict', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM data_dict)) FROM data_dict"""
