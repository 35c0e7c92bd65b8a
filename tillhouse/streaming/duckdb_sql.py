"""DuckDB batch queries that reproduce the final output tables of the streams."""

from tillhouse.functions.duckdb_sql import REVENUE
from tillhouse.operators.duckdb_sql import ITEM_COLUMNS, ITEMS_OF_DISTINCT_RECEIPTS
from tillhouse.reports.duckdb_sql import ENRICHED_ITEMS
from tillhouse.sources.duckdb_sql import ITEMS_IN_FILES

ITEMS_OF_ALL_FILES = f"SELECT {ITEM_COLUMNS} FROM ({ITEMS_IN_FILES})"

DEDUPLICATED_ITEMS = ITEMS_OF_DISTINCT_RECEIPTS

REVENUE_BY_DATE_AND_CATEGORY = f"""
SELECT date, product_category, count(*) AS item_count, {REVENUE} FROM ({ENRICHED_ITEMS}) GROUP BY date, product_category
"""
