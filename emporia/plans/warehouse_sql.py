"""DuckDB SQL for the staged views, the priced lines and the sales fact.

These restate, in plain SQL over the raw tables registered as views under
their own names, what the Spark plans compute; the tests run both and compare.
Money stays exact: converted amounts are integer cents divided with rounding
half away from zero, since DuckDB turns decimal division into a double.
"""

MDY = r"CASE WHEN regexp_full_match({c}, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN try_strptime({c}, '%m/%d/%Y')::DATE END"


def _mdy(c: str) -> str:
    return MDY.format(c=c)


STG_SALES_CTE = f"""
stg_sales AS (
  SELECT order_number, line_item,
         {_mdy('order_date')} AS order_date,
         {_mdy('delivery_date')} AS delivery_date,
         customer_key, store_key, product_key,
         CAST(round(TRY_CAST(trim(quantity) AS DECIMAL(38,6)), 0) AS INTEGER) AS quantity,
         trim(currency_code) AS currency_code,
         CASE WHEN store_key = 0 THEN 'Online' ELSE 'In-Store' END AS channel,
         md5(CAST(order_number AS VARCHAR) || '-' || CAST(line_item AS VARCHAR)) AS sale_key
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_number, line_item
      ORDER BY loaded_at DESC NULLS LAST, quantity DESC NULLS LAST, order_date DESC NULLS LAST,
               delivery_date DESC NULLS LAST, customer_key DESC NULLS LAST, store_key DESC NULLS LAST,
               product_key DESC NULLS LAST, currency_code DESC NULLS LAST) AS rn
    FROM order_lines WHERE order_number IS NOT NULL AND line_item IS NOT NULL
  ) WHERE rn = 1
)"""

STG_CUSTOMERS_CTE = f"""
stg_customers AS (
  SELECT customer_key,
         CASE WHEN trim(gender) IS NULL THEN NULL
              ELSE array_to_string(list_transform(string_split(lower(trim(gender)), ' '),
                   lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') END AS gender,
         trim(name) AS customer_name, trim(city) AS city,
         coalesce(trim(state_code), 'UNKNOWN') AS state_code, trim(state) AS state,
         trim(zip_code) AS zip_code, trim(country) AS country, trim(continent) AS continent,
         {_mdy('birthday')} AS birthday,
         CAST(2021 - year({_mdy('birthday')}) AS INTEGER) AS customer_age_years,
         CASE WHEN 2021 - year({_mdy('birthday')}) < 35 THEN 'Under 35'
              WHEN 2021 - year({_mdy('birthday')}) < 50 THEN '35-49'
              WHEN 2021 - year({_mdy('birthday')}) < 65 THEN '50-64' ELSE '65+' END AS age_band
  FROM shoppers
)"""

STG_PRODUCTS_CTE = """
stg_products AS (
  SELECT product_key, trim(product_name) AS product_name, trim(brand) AS brand, trim(color) AS color,
         cost_dec, price_dec,
         CAST(cost_dec AS DOUBLE) AS unit_cost_usd, CAST(price_dec AS DOUBLE) AS unit_price_usd,
         subcategory_key, trim(subcategory) AS subcategory, category_key, trim(category) AS category,
         CASE WHEN price_u <> 0 THEN
              CAST(sign(price_u - cost_u) * ((2 * abs(price_u - cost_u) * 10000 + price_u) // (2 * price_u))
                   / 100.0 AS DOUBLE) END AS list_margin_pct
  FROM (SELECT *, TRY_CAST(regexp_replace(unit_cost_usd, '[$,\\s]', '', 'g') AS DECIMAL(18,4)) AS cost_dec,
               TRY_CAST(regexp_replace(unit_price_usd, '[$,\\s]', '', 'g') AS DECIMAL(18,4)) AS price_dec,
               CAST(TRY_CAST(regexp_replace(unit_cost_usd, '[$,\\s]', '', 'g') AS DECIMAL(18,4)) * 10000
                    AS HUGEINT) AS cost_u,
               CAST(TRY_CAST(regexp_replace(unit_price_usd, '[$,\\s]', '', 'g') AS DECIMAL(18,4)) * 10000
                    AS HUGEINT) AS price_u
        FROM products)
)"""

STG_STORES_CTE = f"""
stg_stores AS (
  SELECT store_key, trim(country) AS country, trim(state) AS state,
         CAST(TRY_CAST(trim(square_meters) AS DECIMAL(38,6)) AS DOUBLE) AS square_meters,
         {_mdy('open_date')} AS open_date,
         CASE WHEN store_key = 0 THEN 'Online' ELSE 'Physical' END AS store_type,
         CASE WHEN store_key <> 0 THEN CAST(2021 - year({_mdy('open_date')}) AS INTEGER) END AS store_age_years,
         CASE WHEN store_key = 0 THEN 'Online'
              WHEN TRY_CAST(trim(square_meters) AS DOUBLE) < 500 THEN 'Small (<500 sqm)'
              WHEN TRY_CAST(trim(square_meters) AS DOUBLE) < 1000 THEN 'Medium (500-1000 sqm)'
              WHEN TRY_CAST(trim(square_meters) AS DOUBLE) < 1500 THEN 'Large (1000-1500 sqm)'
              ELSE 'XLarge (1500+ sqm)' END AS size_band
  FROM stores
)"""

STG_RATES_CTE = f"""
stg_exchange_rates AS (
  SELECT rate_date, currency_code, max(rate) AS rate_dec
  FROM (SELECT {_mdy('"Date"')} AS rate_date, trim("Currency") AS currency_code,
               TRY_CAST(trim("Exchange") AS DECIMAL(12,6)) AS rate
        FROM exchange_rates WHERE "Date" IS NOT NULL AND "Currency" IS NOT NULL)
  GROUP BY rate_date, currency_code
)"""

# Cents divided by a rate with 6 decimals, rounded half away from zero.
_CONVERT = ("sign({a}) * ((2 * abs({a}) * 1000000 + {r}) // (2 * {r}))")

SALES_LINES_CTE = f"""
priced AS (
  SELECT s.*, p.product_name, p.brand, p.category, p.category_key, p.subcategory, p.subcategory_key,
         p.unit_price_usd, p.unit_cost_usd,
         CAST(round(s.quantity * p.price_dec, 2) * 100 AS HUGEINT) AS rev_list_c,
         CAST(round(s.quantity * p.cost_dec, 2) * 100 AS HUGEINT) AS cost_list_c,
         CAST(coalesce(r.rate_dec, 1) * 1000000 AS HUGEINT) AS rate_u,
         coalesce(r.rate_dec, 1) AS rate_dec,
         (r.rate_dec IS NULL AND s.currency_code IS NOT NULL AND s.currency_code <> 'USD') AS missing
  FROM stg_sales s
  LEFT JOIN stg_products p ON s.product_key = p.product_key
  LEFT JOIN (SELECT * FROM stg_exchange_rates WHERE rate_date IS NOT NULL) r
         ON s.order_date = r.rate_date AND s.currency_code = r.currency_code
),
converted AS (
  SELECT *,
         CASE WHEN rate_u <> 0 THEN {_CONVERT.format(a='rev_list_c', r='rate_u')} END AS rev_c,
         CASE WHEN rate_u <> 0 THEN {_CONVERT.format(a='cost_list_c', r='rate_u')} END AS cost_c
  FROM priced
),
sales_lines AS (
  SELECT sale_key, order_number, line_item, order_date, delivery_date, customer_key, store_key, product_key,
         channel, currency_code, CAST(rate_dec AS DOUBLE) AS exchange_rate,
         coalesce(missing, false) AS fx_rate_missing_flag,
         product_name, brand, category, category_key, subcategory, subcategory_key, quantity,
         unit_price_usd, unit_cost_usd,
         rev_c / 100.0 AS revenue_usd, cost_c / 100.0 AS cost_usd, (rev_c - cost_c) / 100.0 AS profit_usd,
         sign(rev_c - cost_c) * ((2 * abs(rev_c - cost_c) * 10000 + rev_c) // (2 * rev_c)) / 100.0 AS margin_pct,
         CAST(delivery_date - order_date AS INTEGER) AS delivery_days,
         CASE WHEN delivery_date IS NULL THEN 'No Delivery Date'
              WHEN delivery_date - order_date < 0 THEN 'Negative (Error)'
              WHEN delivery_date - order_date <= 3 THEN 'Fast (≤3 days)'
              WHEN delivery_date - order_date <= 7 THEN 'Standard (4-7 days)'
              ELSE 'Slow (8+ days)' END AS delivery_speed_band,
         CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         CAST(date_trunc('quarter', order_date) AS DATE) AS order_quarter,
         CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month_num,
         CAST(dayofweek(order_date) AS INTEGER) AS order_day_of_week
  FROM converted WHERE rev_c > 0
)"""

SALES_FACT_CTE = """
sales_fact AS (
  SELECT l.sale_key, l.order_number, l.line_item, l.order_date, l.delivery_date, l.order_month, l.order_quarter,
         l.order_year, l.order_month_num, l.order_day_of_week, l.customer_key, l.store_key, l.product_key,
         c.customer_name, c.gender, c.country AS customer_country, c.continent, c.age_band,
         st.country AS store_country, st.state AS store_state, st.store_type, st.size_band AS store_size_band,
         l.channel, l.product_name, l.brand, l.category, l.category_key, l.subcategory, l.subcategory_key,
         l.currency_code, l.exchange_rate, l.fx_rate_missing_flag, l.quantity, l.unit_price_usd, l.unit_cost_usd,
         l.revenue_usd, l.cost_usd, l.profit_usd, l.margin_pct, l.delivery_days, l.delivery_speed_band
  FROM sales_lines l
  LEFT JOIN stg_customers c ON l.customer_key = c.customer_key
  LEFT JOIN stg_stores st ON l.store_key = st.store_key
)"""

BASE_CTES = ",".join([STG_SALES_CTE, STG_CUSTOMERS_CTE, STG_PRODUCTS_CTE, STG_STORES_CTE, STG_RATES_CTE,
                      SALES_LINES_CTE, SALES_FACT_CTE])

STAGE_SALES_SQL = f"WITH {STG_SALES_CTE} SELECT * FROM stg_sales"
STAGE_CUSTOMERS_SQL = f"WITH {STG_CUSTOMERS_CTE} SELECT * FROM stg_customers"
STAGE_PRODUCTS_SQL = (f"WITH {STG_PRODUCTS_CTE} SELECT product_key, product_name, brand, color, unit_cost_usd, "
                      "unit_price_usd, subcategory_key, subcategory, category_key, category, list_margin_pct "
                      "FROM stg_products")
STAGE_STORES_SQL = f"WITH {STG_STORES_CTE} SELECT * FROM stg_stores"
STAGE_EXCHANGE_RATES_SQL = (
    f"WITH {STG_RATES_CTE} SELECT rate_date, currency_code, CAST(rate_dec AS DOUBLE) AS exchange_rate_vs_usd, "
    "CASE WHEN rate_dec <> 0 THEN CAST(round(1 / rate_dec::DECIMAL(38,18), 6) AS DOUBLE) END AS usd_per_unit "
    "FROM stg_exchange_rates")
SALES_LINES_SQL = f"WITH {BASE_CTES} SELECT * FROM sales_lines"
SALES_FACT_SQL = f"WITH {BASE_CTES} SELECT * FROM sales_fact"
