"""DuckDB SQL equivalents of the ingestion and file validation queries."""

from tillhouse.functions.duckdb_sql import PURCHASE_DATE, WHITESPACE

_IS_BLANK = f"trim(line, {WHITESPACE}) = ''"
_LINE_WITHOUT_BOM = "CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN line[2:] ELSE line END AS line"

JSON_LINES = f"""
SELECT *, doc ->> 'customer_id' AS customer_id, doc ->> 'date_of_purchase' AS date_of_purchase,
       CASE WHEN json_type(doc, '$.basket') = 'ARRAY' THEN json_extract(doc, '$.basket[*]') END AS elements
FROM (
    SELECT path, line, {_IS_BLANK} AS blank,
           CASE WHEN json_valid(line) AND starts_with(trim(line, {WHITESPACE}), '{{') THEN line END AS doc
    FROM (SELECT path, {_LINE_WITHOUT_BOM} FROM receipt_files) WHERE ends_with(path, '.json'))
"""

_NUMERIC_PRICE = """
CASE WHEN regexp_full_match(element ->> 'price', ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
     THEN TRY_CAST(element ->> 'price' AS DOUBLE)
END"""

ITEMS_IN_FILES = f"""
SELECT path, customer_id, date_of_purchase, TRY_CAST(trunc({_NUMERIC_PRICE}) AS INTEGER) AS price,
       element ->> 'product_id' AS product_id, {PURCHASE_DATE} AS date,
       CASE WHEN json_type(element, '$.quantity') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(element ->> 'quantity' AS BIGINT) END AS quantity,
       contains(path, 'd=2023-05') AS in_may
FROM (SELECT path, customer_id, date_of_purchase, unnest(elements) AS element FROM ({JSON_LINES}))
"""

NESTED_RECEIPTS_WITH_CORRUPT_LINES = f"""
SELECT path, customer_id,
       [CASE WHEN json_type(element) = 'OBJECT'
             THEN struct_pack(price := {_NUMERIC_PRICE}, product_id := element ->> 'product_id') END
        FOR element IN elements] AS basket,
       date_of_purchase, CASE WHEN doc IS NULL THEN line END AS corrupt_record
FROM ({JSON_LINES}) WHERE NOT blank
"""

RECEIPTS_OF_APRIL_AND_RETRIES = f"""
SELECT path, customer_id, date_of_purchase, CAST(len(elements) AS INTEGER) AS basket_size
FROM ({JSON_LINES})
WHERE doc IS NOT NULL AND regexp_matches(path, '(d=2023-04-[0-9]{{2}}|retry)/[^/]*[.]json$')
"""

RECEIPT_LINE_COUNTS = f"""
SELECT path, count(*) AS line_count, count(*) FILTER (blank) AS blank_lines,
       count(*) FILTER (NOT blank AND doc IS NULL) AS corrupt_lines,
       count(*) FILTER (doc IS NOT NULL AND coalesce(len(elements), 0) = 0) AS empty_receipts,
       count(*) FILTER (len(elements) > 0) AS loaded_receipts,
       CAST(coalesce(sum(len(elements)), 0) AS BIGINT) AS item_count
FROM ({JSON_LINES}) GROUP BY path
"""

_CSV_LINES = rf"""
SELECT *, line_no = min(line_no) OVER in_file AS is_header, arg_min(fields, line_no) OVER in_file AS names
FROM (
    SELECT *, [CASE WHEN starts_with(raw, '"')
                    THEN regexp_replace(regexp_extract(raw, '^"((?:[^"\\]|\\.)*)', 1), '\\(["\\])', '\1', 'g')
                    ELSE raw END
               FOR raw IN regexp_extract_all(',' || line, ',((?:"(?:[^"\\]|\\.)*)?[^,]*)', 1)] AS fields
    FROM (
        SELECT feed, path, line_no, regexp_replace(line, '\r$', '') AS line
        FROM (SELECT 'customers' AS feed, path, line_no, {_LINE_WITHOUT_BOM} FROM customer_files
              UNION ALL SELECT 'products', path, line_no, {_LINE_WITHOUT_BOM} FROM product_files)
        WHERE ends_with(path, '.csv') AND NOT {_IS_BLANK}))
WINDOW in_file AS (PARTITION BY feed, path)
"""

_CSV_COLUMNS = (
    "customer_id",
    "loyalty_score",
    "product_id",
    "product_description",
    "product_category",
    "brand",
)
_CSV_VALUES = ", ".join(
    f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
    for name in _CSV_COLUMNS
)
CSV_RECORDS = f"""
SELECT feed, path, contains(path, 'd=2023-05') AS in_may, {_CSV_VALUES}
FROM ({_CSV_LINES}) WHERE NOT is_header AND len(fields) = len(names)
"""

PRODUCTS_IN_FILES = f"""
SELECT path, product_id, product_description, product_category, brand FROM ({CSV_RECORDS}) WHERE feed = 'products'
"""

FIRST_CUSTOMER_FILE = f"""
SELECT customer_id, loyalty_score FROM ({CSV_RECORDS})
WHERE feed = 'customers' AND path = (SELECT min(path) FROM customer_files WHERE ends_with(path, '.csv'))
"""

REJECTED_CSV_LINES = f"""
SELECT feed, path, line_no, line,
       CAST(len(names) AS INTEGER) AS expected_fields, CAST(len(fields) AS INTEGER) AS found_fields
FROM ({_CSV_LINES}) WHERE len(fields) <> len(names)
"""

CSV_HEADER_CHECKS = f"""
WITH files AS (
    SELECT 'customers' AS feed, path, ['customer_id', 'loyalty_score'] AS wanted FROM customer_files
    UNION
    SELECT 'products', path, ['product_id', 'product_description', 'product_category'] FROM product_files
), headers AS (
    SELECT feed, path, any_value(names) AS names, count(*) - 1 AS data_lines FROM ({_CSV_LINES}) GROUP BY feed, path
)
SELECT feed, path,
       CASE WHEN names IS NULL THEN 'empty' WHEN names = wanted THEN 'same'
            WHEN list_sort(names) = list_sort(wanted) THEN 'reordered' ELSE 'different' END AS verdict,
       list_sort([one FOR one IN wanted IF NOT list_contains(coalesce(names, []), one)]) AS missing_columns,
       list_sort(list_distinct([one FOR one IN coalesce(names, []) IF NOT list_contains(wanted, one)]))
           AS extra_columns,
       coalesce(data_lines, 0) AS data_lines
FROM files LEFT JOIN headers USING (feed, path) WHERE ends_with(path, '.csv')
"""

FOLDER_FORMAT_CHECKS = """
WITH files AS (
    SELECT string_split(path, '/') AS parts
    FROM (SELECT path FROM receipt_files UNION SELECT path FROM customer_files UNION SELECT path FROM product_files)
), folders AS (
    SELECT array_to_string(parts[1:depth], '/') AS folder, count(*) AS file_count,
           list_sort(list(DISTINCT regexp_extract(ltrim(parts[-1], '.'), '[.]([^.]*)$', 1))) AS extensions
    FROM (SELECT parts, unnest(range(1, len(parts))) AS depth FROM files) GROUP BY 1
)
SELECT *, CASE WHEN len(extensions) > 1 THEN 'mixed' WHEN extensions[1] IN ('csv', 'json') THEN 'ok'
               ELSE 'unsupported' END AS verdict,
       CASE WHEN len(extensions) = 1 AND extensions[1] IN ('csv', 'json') THEN extensions[1] END AS file_format
FROM folders
"""

RECEIPT_FIELD_PROFILES = f"""
WITH RECURSIVE nodes(path, steps, node) AS (
    SELECT path, CAST([] AS VARCHAR[]), CAST(doc AS JSON) FROM ({JSON_LINES}) WHERE doc IS NOT NULL
    UNION ALL
    SELECT path, list_append(steps, coalesce('.' || name, '[]')), child
    FROM (SELECT path, steps, unnest(json_keys(node)) AS name,
                 unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
          FROM nodes)
), kinds AS (
    SELECT path, steps,
           CASE WHEN json_type(node) = 'OBJECT' THEN 'struct' WHEN json_type(node) = 'VARCHAR' THEN 'string'
                WHEN json_type(node) = 'UBIGINT' THEN IF(TRY_CAST(node AS BIGINT) IS NULL, 'double', 'bigint')
                ELSE nullif(lower(json_type(node)), 'null') END AS kind
    FROM nodes WHERE len(steps) > 0
), fields AS (
    SELECT steps, count(kind) AS value_count, min(path) FILTER (kind IS NOT NULL) AS first_path,
           CASE WHEN count(DISTINCT kind) = 1 THEN min(kind) WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
                ELSE 'string' END AS data_type
    FROM kinds GROUP BY steps)
SELECT substr(array_to_string(steps, ''), 2) AS field, data_type, value_count, first_path FROM fields
WHERE NOT EXISTS (
    SELECT 1 FROM fields AS above
    WHERE above.data_type = 'string' AND len(above.steps) < len(fields.steps)
      AND above.steps = fields.steps[1:len(above.steps)])
"""
