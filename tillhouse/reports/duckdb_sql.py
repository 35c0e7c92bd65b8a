"""DuckDB SQL equivalents of the reports."""

from tillhouse.functions.duckdb_sql import REVENUE
from tillhouse.operators.duckdb_sql import CLEANED_ITEMS, DAILY_SCORES, ITEM_COLUMNS

ENRICHED_ITEMS = f"""
SELECT {ITEM_COLUMNS}, loyalty_score, product_category
FROM ({CLEANED_ITEMS})
LEFT JOIN (
    SELECT customer_id, loyalty_score FROM ({DAILY_SCORES})
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY d) = 1) USING (customer_id)
LEFT JOIN (
    SELECT product_id, product_category FROM products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY d, product_category NULLS LAST) = 1) USING (product_id)
"""

PURCHASE_COUNTS = f"""
SELECT customer_id, product_id, loyalty_score, product_category, count(*) AS purchase_count
FROM ({ENRICHED_ITEMS}) WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
"""

REVENUE_ROLLUP = f"""
SELECT CASE grouping(date, product_category) WHEN 0 THEN 'day' WHEN 2 THEN 'category' ELSE 'total' END AS grain,
       date, product_category, count(*) AS item_count, count(DISTINCT customer_id) AS buyers, {REVENUE}
FROM ({ENRICHED_ITEMS}) GROUP BY ROLLUP (product_category, date)
"""

BEST_SELLERS = f"""
SELECT product_category,
       CAST(row_number() OVER (PARTITION BY product_category ORDER BY revenue DESC, product_id) AS INTEGER) AS place,
       product_id, item_count, revenue
FROM (
    SELECT product_category, product_id, count(*) AS item_count, {REVENUE}
    FROM ({ENRICHED_ITEMS}) WHERE product_id IS NOT NULL GROUP BY product_category, product_id)
QUALIFY place <= 10
"""

REVENUE_BY_SCORE_AT_PURCHASE = f"""
SELECT loyalty_score, count(*) AS item_count, count(DISTINCT item.customer_id) AS buyers, {REVENUE}
FROM (SELECT customer_id, price, coalesce(date, DATE '0001-01-01') AS date FROM ({CLEANED_ITEMS})) AS item
ASOF LEFT JOIN ({DAILY_SCORES}) AS score ON item.customer_id = score.customer_id AND item.date >= score.d
GROUP BY loyalty_score
"""

CUSTOMER_SUMMARIES = f"""
WITH items AS ({CLEANED_ITEMS}),
spend AS (SELECT customer_id, count(*) AS item_count, {REVENUE} FROM items GROUP BY customer_id),
visits AS (
    SELECT customer_id, count(*) AS shopping_days, min(date) AS first_date, max(date) AS last_date, max(gap) AS gap
    FROM (SELECT *, date - lag(date) OVER (PARTITION BY customer_id ORDER BY date) AS gap
          FROM (SELECT DISTINCT customer_id, date FROM items WHERE date IS NOT NULL))
    GROUP BY customer_id)
SELECT customer_id, EXISTS (SELECT 1 FROM customers WHERE customer_id = everyone.customer_id) AS listed,
       coalesce(item_count, 0) AS item_count, coalesce(revenue, 0) AS revenue,
       coalesce(shopping_days, 0) AS shopping_days, first_date, last_date, CAST(gap AS INTEGER) AS longest_gap_days
FROM (SELECT customer_id FROM items UNION SELECT customer_id FROM customers) AS everyone
LEFT JOIN spend USING (customer_id) LEFT JOIN visits USING (customer_id)
WHERE customer_id IS NOT NULL
"""

COHORT_RETENTION = f"""
WITH visits AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('week', date) AS DATE) AS monday
    FROM ({CLEANED_ITEMS}) WHERE customer_id IS NOT NULL AND date IS NOT NULL
), members AS (
    SELECT customer_id, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM visits GROUP BY customer_id)
SELECT cohort_week, CAST((monday - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS buyers, cohort_size,
       CAST(count(*) AS DOUBLE) / cohort_size AS retention
FROM visits JOIN members USING (customer_id) GROUP BY cohort_week, monday, cohort_size
"""

_BASKET_CTES = """
members AS MATERIALIZED (
    SELECT DISTINCT basket_no, element.product_id AS product_id
    FROM (SELECT basket_no, unnest(basket) AS element FROM (SELECT row_number() OVER () AS basket_no, * FROM receipts))
    WHERE element.product_id IS NOT NULL
), singles AS (
    SELECT product_id, count(*) AS baskets FROM members GROUP BY product_id
), pairs AS (
    SELECT product_a, product_b, together, a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
          FROM members AS a JOIN members AS b ON a.basket_no = b.basket_no AND a.product_id < b.product_id
          GROUP BY 1, 2 HAVING count(*) >= 5)
    JOIN singles AS a ON a.product_id = product_a JOIN singles AS b ON b.product_id = product_b
)"""
_BASKET_TOTAL = "(SELECT count(DISTINCT basket_no) FROM members)"

PAIR_AFFINITIES = f"""
WITH {_BASKET_CTES}
SELECT *, CAST(together AS DOUBLE) / baskets_a AS confidence,
       CAST(together AS DOUBLE) * {_BASKET_TOTAL} / (baskets_a * baskets_b) AS lift
FROM pairs
"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE {_BASKET_CTES}, links AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM pairs WHERE 20 * together >= baskets_a + baskets_b - together
), reach(product_id, origin) AS (
    SELECT product_id, product_id FROM singles
    UNION
    SELECT there, origin FROM reach JOIN links ON here = product_id WHERE origin < there
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reach GROUP BY product_id
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {_BASKET_CTES}, occurrences(basket_no, product_ids) AS (
    SELECT basket_no, [product_id] FROM members
    UNION ALL
    SELECT basket_no, list_append(product_ids, product_id)
    FROM occurrences JOIN members USING (basket_no) WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= greatest(20, {_BASKET_TOTAL} / 1000)
)
SELECT product_ids, CAST(len(product_ids) AS INTEGER) AS set_size, count(*) AS basket_count
FROM occurrences WHERE len(product_ids) > 1 GROUP BY product_ids
"""
