"""DuckDB statements that state what the retail report and upkeep jobs return."""

ORDER_COLUMNS = (
    "row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,"
    " city, state, postal_code, region, product_id, category, sub_category, product_name, sales,"
    " quantity, discount, profit"
)

_UNRETURNED = "(SELECT * FROM retail_orders WHERE order_id NOT IN (SELECT order_id FROM order_returns WHERE order_id IS NOT NULL))"

TOP_CITY_BY_SALES_SQL = f"""
SELECT city, sum(sales) AS sales FROM {_UNRETURNED} GROUP BY city ORDER BY sales DESC, city LIMIT 1"""

TOP_PRODUCTS_BY_PROFIT_SQL = f"""
SELECT product_id, product_name, category, sub_category, prft FROM (
  SELECT *, sum(profit) OVER (PARTITION BY product_id, product_name) AS prft FROM {_UNRETURNED})
ORDER BY prft DESC, product_id, product_name, category, sub_category LIMIT 5"""

TOP_CUSTOMER_BY_LINES_SQL = """
SELECT customer_id, customer_name, count(*) AS cnt FROM retail_orders
GROUP BY customer_id, customer_name ORDER BY cnt DESC, customer_id, customer_name LIMIT 1"""

TOP_CUSTOMER_BY_SALES_SQL = """
SELECT customer_id, customer_name, sum(sales) AS sls FROM retail_orders
GROUP BY customer_id, customer_name ORDER BY sls DESC, customer_id, customer_name LIMIT 1"""

QUANTITY_BY_PRODUCT_SQL = """
SELECT product_name, CAST(sum(quantity) AS BIGINT) AS qty FROM retail_orders GROUP BY product_name"""

DROP_RETURN_HEADER_ROWS_SQL = """
SELECT returned, order_id FROM order_returns WHERE returned IS NULL OR returned <> 'Returned'"""

UPDATE_REGION_BY_CUSTOMER_SQL = f"""
SELECT {ORDER_COLUMNS.replace('region,', "CASE WHEN upper(customer_name) = upper((SELECT customer_name FROM retail_orders ORDER BY row_id LIMIT 1)) THEN 'East' ELSE region END AS region,")}
FROM retail_orders"""

DELETE_REGION_ROWS_SQL = f"""
SELECT {ORDER_COLUMNS} FROM retail_orders WHERE region IS NULL OR region <> 'East'"""

DEDUPE_ORDER_ROWS_SQL = f"""SELECT DISTINCT {ORDER_COLUMNS} FROM retail_orders"""

POSTAL_CODE_TO_INT_SQL = f"""
SELECT {ORDER_COLUMNS.replace('postal_code,', "CASE WHEN regexp_full_match(postal_code, '[+-]?[0-9]+') THEN TRY_CAST(postal_code AS INTEGER) END AS postal_code,")}
FROM retail_orders"""

_ORDER_DAY = """COALESCE(
  CASE WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
       THEN strftime(try_strptime(order_date, '%m/%d/%Y'), '%Y-%m-%d') END,
  CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN strftime(try_strptime(order_date, '%Y-%m-%d'), '%Y-%m-%d') END)"""

ORDERS_BY_DATE_PARTITIONS_SQL = f"""
SELECT * FROM (SELECT {ORDER_COLUMNS}, {_ORDER_DAY} AS order_day FROM retail_orders) WHERE order_day IS NOT NULL"""

DROP_ORDER_PARTITION_SQL = f"""
SELECT * FROM ({ORDERS_BY_DATE_PARTITIONS_SQL}) WHERE order_day <> '2024-02-29'"""

TRUNCATE_ORDERS_SQL = f"""SELECT * FROM ({ORDERS_BY_DATE_PARTITIONS_SQL}) WHERE false"""

OVERWRITE_ORDER_PARTITION_SQL = f"""
WITH t AS ({ORDERS_BY_DATE_PARTITIONS_SQL})
SELECT * FROM t WHERE order_day <> '2024-03-15'
   OR NOT EXISTS (SELECT 1 FROM t WHERE order_day = '2024-03-15' AND ship_mode = 'Same Day')
UNION ALL
SELECT * FROM t WHERE order_day = '2024-03-15' AND ship_mode = 'Same Day'
   AND EXISTS (SELECT 1 FROM t WHERE order_day = '2024-03-15' AND ship_mode = 'Same Day')"""

ADD_ORDER_PARTITION_SQL = ORDERS_BY_DATE_PARTITIONS_SQL

ORDERS_JSON_ROUND_TRIP_SQL = """
SELECT row_id, order_id, order_date, customer_id, city, postal_code, product_id, sales, quantity,
       discount, profit FROM retail_orders"""

LABELED_FEATURES_SQL = """
SELECT sales AS label, [CAST(quantity AS DOUBLE)] AS features FROM retail_orders
WHERE sales IS NOT NULL AND quantity IS NOT NULL"""

FIT_SALES_ON_QUANTITY_SQL = """
SELECT sum(quantity * sales) / sum(quantity * quantity) AS coefficient, count(*) AS rows
FROM retail_orders WHERE sales IS NOT NULL AND quantity IS NOT NULL"""

FIT_SALES_ON_QUANTITY_WITH_INTERCEPT_SQL = """
SELECT coalesce(regr_slope(sales, quantity), 0) AS slope,
       CASE WHEN regr_slope(sales, quantity) IS NULL THEN avg(sales) ELSE regr_intercept(sales, quantity) END AS intercept,
       count(*) AS rows
FROM retail_orders WHERE sales IS NOT NULL AND quantity IS NOT NULL"""

PREDICT_SALES_SQL = """
WITH fit AS (SELECT sum(quantity * sales) / sum(quantity * quantity) AS c FROM retail_orders
             WHERE sales IS NOT NULL AND quantity IS NOT NULL)
SELECT sales AS label, (SELECT c FROM fit) * quantity AS prediction FROM retail_orders
WHERE sales IS NOT NULL AND quantity IS NOT NULL"""

_SELF_JOIN_MEAN = """SELECT avg(t1.sales) AS mean, count(*) AS pairs
FROM retail_orders t1 JOIN retail_orders t2 ON t1.city = t2.city AND t1.sub_category = t2.sub_category
WHERE t1.quantity < 3"""

COMPARE_FORMATS_SQL = f"""
WITH r AS ({_SELF_JOIN_MEAN})
SELECT 'text' AS left_format, 'text' AS right_format, mean, pairs FROM r
UNION ALL SELECT 'parquet_none', 'parquet_none', mean, pairs FROM r
UNION ALL SELECT 'parquet_snappy', 'parquet_snappy', mean, pairs FROM r
UNION ALL SELECT 'parquet_gzip', 'parquet_gzip', mean, pairs FROM r
UNION ALL SELECT 'text', 'parquet_snappy', mean, pairs FROM r"""


UNIFY_CUSTOMER_NAMES_SQL = """
WITH spellings AS (SELECT customer_id, customer_name, count(*) AS n FROM retail_orders GROUP BY ALL),
usual AS (SELECT customer_id, customer_name AS usual_name FROM spellings
          QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, encode(customer_name)) = 1)
SELECT o.* REPLACE (u.usual_name AS customer_name) FROM retail_orders o JOIN usual u ON o.customer_id = u.customer_id"""

SALES_FIT_BY_DAY_SQL = f"""
WITH days AS (SELECT order_day, count(*) AS n, sum(quantity * sales) AS xy, sum(quantity * quantity) AS xx
              FROM ({ORDERS_BY_DATE_PARTITIONS_SQL}) WHERE sales IS NOT NULL GROUP BY order_day)
SELECT order_day, CAST(sum(n) OVER w AS BIGINT) AS rows, sum(xy) OVER w / nullif(sum(xx) OVER w, 0) AS coefficient
FROM days WINDOW w AS (ORDER BY order_day)"""

CUSTOMER_RETENTION_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM ({ORDERS_BY_DATE_PARTITIONS_SQL})),
dated AS (SELECT customer_id, sales, substr(order_day, 1, 7) AS m,
                 min(substr(order_day, 1, 7)) OVER (PARTITION BY customer_id) AS cohort FROM lines),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY cohort)
SELECT cohort, 12 * (CAST(substr(m, 1, 4) AS INT) - CAST(substr(cohort, 1, 4) AS INT))
               + CAST(substr(m, 6) AS INT) - CAST(substr(cohort, 6) AS INT) AS months_later,
       count(DISTINCT customer_id) AS customers, any_value(cohort_size) AS cohort_size, coalesce(sum(sales), 0) AS sales
FROM dated JOIN sizes USING (cohort) GROUP BY cohort, m"""
