"""DuckDB SQL equivalents of the cleaning, validation and profiling operators."""

from tillhouse.functions.duckdb_sql import INTEGER_SCORE, PURCHASE_DATE, WHITESPACE

ITEM_COLUMNS = "customer_id, date_of_purchase, price, product_id, date"

DELIVERED_ITEMS = f"""
SELECT customer_id, date_of_purchase, TRY_CAST(element.price AS INTEGER) AS price, element.product_id AS product_id,
       {PURCHASE_DATE} AS date, d
FROM (SELECT customer_id, date_of_purchase, d, unnest(basket) AS element FROM receipts)
"""

CLEANED_ITEMS = f"SELECT {ITEM_COLUMNS} FROM ({DELIVERED_ITEMS})"
CLEANED_CUSTOMERS = (
    f"SELECT customer_id, {INTEGER_SCORE} AS loyalty_score FROM customers"
)
CLEANED_PRODUCTS = (
    "SELECT product_id, product_description, product_category FROM products"
)

DAILY_SCORES = f"""
SELECT customer_id, d, max({INTEGER_SCORE}) AS loyalty_score FROM customers
WHERE customer_id IS NOT NULL GROUP BY customer_id, d
"""

CLEANING_LOSSES = f"""
WITH by_receipt AS (
    SELECT d, count(*) AS receipt_count, count(*) FILTER (coalesce(len(basket), 0) = 0) AS dropped_receipts
    FROM receipts GROUP BY d
), by_item AS (
    SELECT d, count(*) AS items, count(*) FILTER (element.price IS NULL AND element.product_id IS NULL) AS empty,
           count(*) FILTER (element.price NOT BETWEEN -2147483648 AND 2147483647) AS prices,
           count(*) FILTER (date_of_purchase IS NOT NULL AND {PURCHASE_DATE} IS NULL) AS dates
    FROM (SELECT d, date_of_purchase, unnest(basket) AS element FROM receipts) GROUP BY d
)
SELECT d, receipt_count, dropped_receipts, coalesce(items, 0) AS item_count, coalesce(empty, 0) AS null_elements,
       coalesce(prices, 0) AS lost_prices, coalesce(dates, 0) AS lost_dates
FROM by_receipt LEFT JOIN by_item USING (d)
"""

FAULTY_ITEMS = f"""
SELECT * FROM (
    SELECT *, concat_ws(',',
        CASE WHEN date IS NULL THEN 'bad_date' END,
        CASE WHEN price IS NULL THEN 'bad_price' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM customers WHERE customer_id = item.customer_id) THEN 'unknown_customer' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM products WHERE product_id = item.product_id) THEN 'unknown_product' END
    ) AS reasons
    FROM ({CLEANED_ITEMS}) AS item)
WHERE reasons <> ''
"""

DISTINCT_RECEIPTS = """
SELECT customer_id, date_of_purchase, basket, min(d) AS first_d, max(d) AS last_d, count(*) AS arrivals
FROM receipts GROUP BY customer_id, date_of_purchase, basket
"""

ITEMS_OF_DISTINCT_RECEIPTS = f"""
SELECT customer_id, date_of_purchase, TRY_CAST(element.price AS INTEGER) AS price, element.product_id AS product_id,
       {PURCHASE_DATE} AS date
FROM (SELECT customer_id, date_of_purchase, unnest(basket) AS element FROM ({DISTINCT_RECEIPTS}))
"""

DELIVERY_LAGS = f"""
SELECT d, CAST(d - {PURCHASE_DATE} AS INTEGER) AS lag_days, count(*) AS receipt_count,
       CAST(coalesce(sum(len(basket)), 0) AS BIGINT) AS item_count
FROM receipts GROUP BY 1, 2
"""

DELIVERY_VOLUME_CHECKS = """
WITH calendar AS (
    SELECT first_day + CAST(unnest(range(last_day - first_day + 1)) AS INTEGER) AS d
    FROM (SELECT min(d) AS first_day, max(d) AS last_day FROM receipts)
), volumes AS (
    SELECT d, coalesce(n, 0) AS receipt_count, median(n) OVER (PARTITION BY dayofweek(d)) AS usual_count
    FROM calendar LEFT JOIN (SELECT d, count(*) AS n FROM receipts GROUP BY d) USING (d))
SELECT *, CASE WHEN receipt_count = 0 THEN 'missing' WHEN receipt_count * 1.5 < usual_count THEN 'low'
               WHEN receipt_count > usual_count * 1.5 THEN 'high' ELSE 'normal' END AS verdict
FROM volumes
"""

MALFORMED_IDS = f"WITH items AS ({CLEANED_ITEMS})" + " UNION ALL ".join(
    f"""
    SELECT '{key}' AS column_name, found_id, listed_id, count(*) AS item_count
    FROM (SELECT {key} AS found_id, upper(trim({key}, {WHITESPACE})) AS listed_id FROM items)
    WHERE NOT EXISTS (SELECT 1 FROM {table} WHERE {key} = found_id)
      AND EXISTS (SELECT 1 FROM {table} WHERE {key} = listed_id)
    GROUP BY found_id, listed_id"""
    for key, table in [("customer_id", "customers"), ("product_id", "products")]
)

OVERPRICED_ITEMS = f"""
WITH items AS ({CLEANED_ITEMS}), usual AS (
    SELECT product_id, price AS usual_price FROM items WHERE price > 0 GROUP BY product_id, price
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, price) = 1
        AND sum(count(*)) OVER (PARTITION BY product_id) >= 10)
SELECT {ITEM_COLUMNS}, usual_price FROM items JOIN usual USING (product_id)
WHERE price >= 20 * CAST(usual_price AS BIGINT)
"""

COLUMN_PROFILES = f"WITH items AS ({CLEANED_ITEMS})" + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count,
           CAST(min({name}) AS VARCHAR) AS min_value, CAST(max({name}) AS VARCHAR) AS max_value
    FROM items""" for name in ITEM_COLUMNS.split(", "))

KEY_PROFILES = f"WITH items AS ({DELIVERED_ITEMS})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS candidate, CAST((SELECT count(*) FROM items) - coalesce(sum(n), 0) AS BIGINT) AS null_key_rows,
           count(*) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
           count(*) FILTER (day_count > 1) AS multi_day_keys, coalesce(max(n), 0) AS max_rows
    FROM (SELECT count(*) AS n, count(DISTINCT d) AS day_count FROM items
          WHERE ({" || ".join(keys)}) IS NOT NULL GROUP BY {", ".join(keys)})"""
    for name, keys in [
        ("time", ["date_of_purchase"]),
        ("customer_time", ["date_of_purchase", "customer_id"]),
        ("customer_time_product", ["date_of_purchase", "customer_id", "product_id"]),
    ]
)

SKIPPED_ITEMS = f"""
WITH items AS (
    SELECT *, min(d) OVER (PARTITION BY date_of_purchase) AS stored_day
    FROM ({DELIVERED_ITEMS}) WHERE date_of_purchase IS NOT NULL)
SELECT customer_id, date_of_purchase, price, product_id, d, stored_day,
       CASE WHEN min(d) OVER (PARTITION BY date_of_purchase, customer_id, product_id, price) = stored_day
            THEN 'resent' ELSE 'lost' END AS cause
FROM items QUALIFY d > stored_day
"""

STALE_SCORES = f"""
WITH scores AS ({DAILY_SCORES}),
spans AS (SELECT customer_id, min(d) AS stored_day, max(d) AS latest_day FROM scores GROUP BY customer_id)
SELECT spans.customer_id, stored_day, earliest.loyalty_score AS stored_score,
       latest_day, latest.loyalty_score AS latest_score
FROM spans
JOIN scores AS earliest ON earliest.customer_id = spans.customer_id AND earliest.d = stored_day
JOIN scores AS latest ON latest.customer_id = spans.customer_id AND latest.d = latest_day
WHERE earliest.loyalty_score IS DISTINCT FROM latest.loyalty_score
"""

SCORE_HISTORY = f"""
SELECT customer_id, d AS valid_from, lead(d) OVER (PARTITION BY customer_id ORDER BY d) AS valid_to, loyalty_score
FROM (
    SELECT * FROM ({DAILY_SCORES})
    WINDOW by_day AS (PARTITION BY customer_id ORDER BY d)
    QUALIFY row_number() OVER by_day = 1 OR lag(loyalty_score) OVER by_day IS DISTINCT FROM loyalty_score)
"""
