"""DuckDB queries that compute the expected contents of stored tables and exports without writing any data."""

from tillhouse.functions.duckdb_sql import REVENUE
from tillhouse.operators.duckdb_sql import (
    DAILY_SCORES,
    DELIVERED_ITEMS,
    ITEM_COLUMNS,
    ITEMS_OF_DISTINCT_RECEIPTS,
)
from tillhouse.sources.duckdb_sql import ITEMS_IN_FILES


def build_insert_only_merge_sql(
    source_sql: str, merge_key: str, version_expr: str
) -> str:
    """Build SQL that simulates one insert-only merge per ``version_expr`` value, tagging each row with its version."""
    return f"""
    SELECT * FROM (SELECT *, CAST({version_expr} AS BIGINT) AS version FROM ({source_sql}))
    QUALIFY {merge_key} IS NULL OR version = min(version) OVER (PARTITION BY {merge_key})
    """


FROM_MAY = "d >= DATE '2023-05-01'"
_MONTH = "CASE WHEN d < DATE '2023-04-01' THEN 0 WHEN d < DATE '2023-05-01' THEN 1 ELSE 2 END"
_MONTHLY_TABLE = build_insert_only_merge_sql(
    DELIVERED_ITEMS, "date_of_purchase", _MONTH
)

ITEMS_MERGED_ON_TILL_TIME = f"""
SELECT {ITEM_COLUMNS}, version FROM ({build_insert_only_merge_sql(DELIVERED_ITEMS, "date_of_purchase", FROM_MAY)})
"""

ITEMS_MERGED_ON_CUSTOMER_AND_TIME = f"""
SELECT {ITEM_COLUMNS} FROM ({DELIVERED_ITEMS}) WHERE customer_id IS NOT NULL AND date_of_purchase IS NOT NULL
QUALIFY ({FROM_MAY}) = min({FROM_MAY}) OVER (PARTITION BY customer_id, date_of_purchase)
"""

ITEMS_WITH_A_NULL_KEY = f"""
SELECT {ITEM_COLUMNS}, CAST({FROM_MAY} AS BIGINT) AS version
FROM ({DELIVERED_ITEMS}) WHERE customer_id IS NULL OR date_of_purchase IS NULL
"""

ITEMS_WITH_LATER_QUANTITY = f"""
SELECT customer_id, date_of_purchase, price, product_id, CASE WHEN in_may THEN quantity END AS quantity
FROM ({build_insert_only_merge_sql(ITEMS_IN_FILES, "date_of_purchase", "in_may")})
"""

ITEMS_MERGED_DAILY = f"""
SELECT {ITEM_COLUMNS}, d AS loaded_day
FROM ({build_insert_only_merge_sql(DELIVERED_ITEMS, "date_of_purchase", "d - DATE '1970-01-01'")})
"""

CURRENT_SCORES = f"""
SELECT customer_id, loyalty_score, d AS score_day, CAST([0, 2, 1][1 + {_MONTH}] AS BIGINT) AS last_version
FROM ({DAILY_SCORES}) QUALIFY d = max(d) OVER (PARTITION BY customer_id)
"""

DAILY_REVENUE_BY_VERSION = f"""
SELECT as_of AS version, date, count(*) AS item_count, {REVENUE}
FROM (SELECT date, price, unnest(range(version, 3)) AS as_of FROM ({_MONTHLY_TABLE})) GROUP BY as_of, date
"""

ITEMS_ADDED_AFTER_FIRST_VERSION = (
    f"SELECT {ITEM_COLUMNS}, version FROM ({_MONTHLY_TABLE}) WHERE version > 0"
)

TOTALS_BEFORE_AND_AFTER_RESTORE = f"""
WITH items AS ({DELIVERED_ITEMS}), earlier AS (SELECT * FROM items WHERE NOT {FROM_MAY})
SELECT CAST(0 AS BIGINT) AS version, 'WRITE' AS operation, count(*) AS item_count, {REVENUE} FROM earlier
UNION ALL SELECT 1, 'MERGE', count(*), {REVENUE} FROM ({ITEMS_MERGED_ON_TILL_TIME})
UNION ALL SELECT 2, 'RESTORE', count(*), {REVENUE} FROM earlier
UNION ALL SELECT 3, 'MERGE', count(*), {REVENUE} FROM items
WHERE NOT {FROM_MAY} OR NOT EXISTS (
    SELECT 1 FROM earlier WHERE customer_id = items.customer_id AND date_of_purchase = items.date_of_purchase)
"""

ITEMS_CHANGED_BY_A_REBUILD = f"""
SELECT {ITEM_COLUMNS}, count(*) FILTER (rebuilt) - count(*) FILTER (NOT rebuilt) AS copies_added
FROM (SELECT {ITEM_COLUMNS}, false AS rebuilt FROM ({ITEMS_MERGED_ON_TILL_TIME})
      UNION ALL SELECT {ITEM_COLUMNS}, true FROM ({ITEMS_OF_DISTINCT_RECEIPTS}))
GROUP BY {ITEM_COLUMNS} HAVING copies_added <> 0
"""

STORED_PRODUCT_TOTALS = f"""
SELECT product_id, count(*) AS item_count, {REVENUE}, max(version) AS last_version
FROM ({_MONTHLY_TABLE}) GROUP BY product_id
"""

COMMITS_WITHOUT_TIMES = f"""
WITH items AS ({DELIVERED_ITEMS}), kept AS ({_MONTHLY_TABLE})
SELECT n AS version, CASE n WHEN 0 THEN 'WRITE' ELSE 'MERGE' END AS operation, nullif(n, 0) - 1 AS read_version,
       CASE WHEN n > 0 THEN 'date_of_purchase' END AS merge_key,
       (SELECT count(*) FROM items WHERE {_MONTH} = n OR (n = 3 AND date_of_purchase IS NOT NULL)) AS source_rows,
       (SELECT count(*) FROM kept WHERE kept.version = n) AS inserted_rows
FROM range(4) AS numbers(n)
"""

TOTALS_BEFORE_AND_AFTER_COMPACTION = f"""
SELECT unnest(range(2, 4)) AS version, *
FROM (SELECT count(*) AS row_count, count(DISTINCT date_of_purchase) AS distinct_keys, {REVENUE}
      FROM ({_MONTHLY_TABLE}))
"""

VERSIONS_AFTER_VACUUM = f"""
WITH items AS ({DELIVERED_ITEMS})
SELECT CAST(0 AS BIGINT) AS version, false AS readable, CAST(NULL AS BIGINT) AS row_count
UNION ALL SELECT 1, true, count(*) FROM items WHERE d < DATE '2023-05-01'
UNION ALL SELECT 2, true, count(*) FROM items WHERE d < DATE '2023-05-28'
UNION ALL SELECT 3, true, count(*)
FROM ({build_insert_only_merge_sql("SELECT * FROM items", "date_of_purchase", "d >= DATE '2023-05-28'")})
"""

WRITE_OUTCOMES_WITHOUT_MESSAGES = f"""
SELECT unnest(['no_key', 'unknown_key', 'type_conflict', 'unknown_format']) AS attempt, false AS accepted,
       CAST(0 AS BIGINT) AS version, (SELECT count(*) FROM customers WHERE NOT {FROM_MAY}) AS row_count
UNION ALL SELECT 'valid', true, 1, count(*) FROM ({build_insert_only_merge_sql("SELECT * FROM customers", "customer_id", FROM_MAY)})
"""

PRODUCTS_IN_THREE_FORMATS = """
SELECT unnest(['parquet', 'json']) AS file_format, product_id, product_description, product_category FROM products
UNION ALL
SELECT 'csv', nullif(product_id, ''), nullif(product_description, ''), nullif(product_category, '') FROM products
"""

EXPORTED_DATES = f"""
SELECT date, count(*) AS item_count, {REVENUE}, bool_or({FROM_MAY}) AS rewritten FROM ({DELIVERED_ITEMS}) GROUP BY date
"""
