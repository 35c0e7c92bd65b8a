"""DuckDB SQL equivalents of the sales job's outputs."""

from tillhouse.functions.duckdb_sql import INTEGER_SCORE, REVENUE
from tillhouse.operators.duckdb_sql import (
    CLEANED_CUSTOMERS,
    CLEANED_ITEMS,
    CLEANED_PRODUCTS,
    DELIVERED_ITEMS,
    ITEM_COLUMNS,
)
from tillhouse.sources.duckdb_sql import CSV_RECORDS, ITEMS_IN_FILES
from tillhouse.tables.duckdb_sql import FROM_MAY, build_insert_only_merge_sql

ITEMS_AFTER_ONE_RUN = f"SELECT {ITEM_COLUMNS} FROM ({ITEMS_IN_FILES})"

ITEMS_AFTER_TWO_RUNS = f"""
WITH items AS ({ITEMS_IN_FILES}), first_run AS (SELECT * FROM items WHERE NOT in_may)
SELECT {ITEM_COLUMNS} FROM first_run
UNION ALL
SELECT {ITEM_COLUMNS} FROM items
WHERE NOT EXISTS (SELECT 1 FROM first_run WHERE first_run.date_of_purchase = items.date_of_purchase)
"""

ITEMS_OF_FILES_READ_ONCE = f"""
SELECT {ITEM_COLUMNS} FROM ({build_insert_only_merge_sql(ITEMS_IN_FILES, "date_of_purchase", "in_may")})
"""

_SOURCE_KEYS = f"""
SELECT 'transactions' AS table_name, date_of_purchase AS merge_key, d FROM ({DELIVERED_ITEMS})
UNION ALL SELECT 'customers', customer_id, d FROM customers
UNION ALL SELECT 'products', product_id, d FROM products
"""
_TABLE_NAMES = "SELECT unnest(['transactions', 'customers', 'products']) AS table_name"

RERUN_COMMITS = f"""
WITH sizes AS (
    SELECT table_name, count(d) AS offered, count(d) - count(merge_key) AS keyless
    FROM ({_TABLE_NAMES}) LEFT JOIN ({_SOURCE_KEYS}) USING (table_name) GROUP BY table_name)
SELECT table_name, CAST(0 AS BIGINT) AS version, 'WRITE' AS operation,
       offered AS source_rows, offered AS inserted_rows, offered AS table_rows FROM sizes
UNION ALL SELECT table_name, 1, 'MERGE', offered, keyless, offered + keyless FROM sizes
"""

TABLES_BEFORE_AND_AFTER_RESTART = f"""
WITH kept AS ({build_insert_only_merge_sql(_SOURCE_KEYS, "(table_name || merge_key)", FROM_MAY)}),
stages AS (
    SELECT table_name, 'stopped' AS stage, CAST(table_name = 'transactions' AS BIGINT) AS version FROM ({_TABLE_NAMES})
    UNION ALL SELECT table_name, 'finished', 1 FROM ({_TABLE_NAMES}))
SELECT stages.*, count(d) AS row_count, count(d) - count(merge_key) AS null_key_rows
FROM stages LEFT JOIN kept ON kept.table_name = stages.table_name AND kept.version <= stages.version
GROUP BY ALL
"""

TABLES_BEFORE_AND_AFTER_REFRESH = f"""
SELECT 'transactions' AS table_name, CAST(0 AS BIGINT) AS version, count(*) AS row_count,
       'customer_id,basket,date_of_purchase,d' AS column_names FROM receipts WHERE NOT {FROM_MAY}
UNION ALL SELECT 'customers', 0, count(*), 'customer_id,loyalty_score,d' FROM customers WHERE NOT {FROM_MAY}
UNION ALL SELECT 'products', 0, count(*), 'product_id,product_description,product_category,d'
          FROM products WHERE NOT {FROM_MAY}
UNION ALL SELECT 'transactions', 1, count(*), 'customer_id,date_of_purchase,price,product_id,date'
          FROM ({DELIVERED_ITEMS})
UNION ALL SELECT 'customers', 1, count(*), 'customer_id,loyalty_score' FROM customers
UNION ALL SELECT 'products', 1, count(*), 'product_id,product_description,product_category' FROM products
"""

WEEKLY_TABLES_WITHOUT_FILE_COUNTS = f"""
WITH offered AS (
    SELECT table_name, merge_key, least(4, greatest(0, floor((d - DATE '2023-04-27') / 7))) AS week
    FROM ({_SOURCE_KEYS})
), versions AS (
    SELECT table_name, version, CASE WHEN version < 2 THEN 0 ELSE 2 END AS rebuilt
    FROM (SELECT table_name, unnest(range(5)) AS version FROM ({_TABLE_NAMES}))
), stored AS (
    SELECT table_name, version, greatest(week, rebuilt) AS taken,
           CASE WHEN merge_key IS NULL THEN version - taken + 1 ELSE 1 END AS copies
    FROM versions JOIN offered USING (table_name) WHERE week <= version
    QUALIFY merge_key IS NULL OR taken = min(taken) OVER (PARTITION BY table_name, version, merge_key))
SELECT table_name, version, CAST(coalesce(sum(copies), 0) AS BIGINT) AS row_count,
       CAST(CASE WHEN version = 4 THEN 2 ELSE 0 END AS BIGINT) AS oldest_readable
FROM versions LEFT JOIN stored USING (table_name, version) GROUP BY table_name, version
"""

PLAIN_EXPORT_ROWS = rf"""
SELECT 'transactions' AS table_name, * FROM ({CLEANED_ITEMS})
UNION ALL BY NAME SELECT 'customers' AS table_name, * FROM ({CLEANED_CUSTOMERS})
UNION ALL BY NAME
SELECT 'products' AS table_name, regexp_replace(COLUMNS(*), '[\x00-\x08\x0b\x0c\x0e-\x1f]', chr(65533), 'g')
FROM ({CLEANED_PRODUCTS})
"""

CUSTOMERS_AFTER_ERASURE = f"""
WITH active AS (
    SELECT customer_id FROM receipts WHERE {FROM_MAY} UNION SELECT customer_id FROM customers WHERE {FROM_MAY})
SELECT customer_id, count(*) FILTER (NOT is_item) AS customer_rows, count(*) FILTER (is_item) AS item_count, {REVENUE}
FROM (SELECT CASE WHEN customer_id IN (FROM active) THEN customer_id END AS customer_id, price, true AS is_item
      FROM ({CLEANED_ITEMS})
      UNION ALL
      SELECT customer_id, NULL, false FROM customers WHERE customer_id IS NULL OR customer_id IN (FROM active))
GROUP BY customer_id
"""

CUSTOMERS_AFTER_TWO_LOADS = f"""
SELECT customer_id, {INTEGER_SCORE} AS loyalty_score
FROM ({build_insert_only_merge_sql(CSV_RECORDS, "customer_id", "in_may")}) WHERE feed = 'customers'
"""

PRODUCTS_AFTER_TWO_LOADS = f"""
SELECT product_id, product_description, product_category, brand
FROM ({build_insert_only_merge_sql(CSV_RECORDS, "product_id", "in_may")}) WHERE feed = 'products'
"""

NEWEST_ITEMS = f"""
{CLEANED_ITEMS}
ORDER BY date DESC NULLS LAST, date_of_purchase DESC NULLS LAST,
         customer_id NULLS LAST, product_id NULLS LAST, price NULLS LAST
LIMIT 20
"""

REVENUE_BY_SCORE_AND_CATEGORY = f"""
SELECT loyalty_score, product_category, count(*) AS item_count, {REVENUE}
FROM (
    SELECT price,
           (SELECT max({INTEGER_SCORE}) FROM customers WHERE customer_id = item.customer_id) AS loyalty_score,
           (SELECT min(product_category) FROM products WHERE product_id = item.product_id) AS product_category
    FROM ({CLEANED_ITEMS}) AS item)
GROUP BY loyalty_score, product_category
"""
