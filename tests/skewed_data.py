"""Generate a scaled-up, heavily skewed copy of a data directory for benchmarks and correctness checks at scale.

    python -m tests.skewed_data SOURCE_DIR NEW_DIR COPIES [keys|rows]

Each copy gets unique IDs and purchase timestamps, and a third of each archive's lines go into a single file.
With "keys", a third of the receipts share one customer, a third share one purchase timestamp, and a third of the
items share one product. With "rows", a third of the receipts, customers and products are duplicates of one row.
"""

import sys
from pathlib import Path

import duckdb

COPY_NUMBER = "lpad(CAST(n AS VARCHAR), 3, '0')"


def make_ids_unique_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '([CPcp])([0-9]{{7}})', '\\1' || {COPY_NUMBER} || '\\2', 'g')"


def make_timestamps_unique_sql(expr: str) -> str:
    return (
        f"regexp_replace({expr}, '(:[0-9]{{2}}[.][0-9]{{6}})', '\\1' || {COPY_NUMBER})"
    )


def sample_one_third_sql(salt: object) -> str:
    return f"hash(file_row_number * 1000 + n, {salt}) % 3 = 0"


def build_archive_sql(
    line_expr: str, hot_file: str, skew_condition: str = "true"
) -> str:
    return f"""
        SELECT path, row_number() OVER (PARTITION BY path ORDER BY line_no, n, file_row_number) AS line_no, line
        FROM (SELECT CASE WHEN {sample_one_third_sql(1)} AND line_no > 1 AND {skew_condition} THEN '{hot_file}' ELSE path END AS path,
                     line_no, n, file_row_number, {line_expr} AS line
              FROM copies WHERE n = 0 OR line_no > 1)"""


def build_dataset_statements(skew: str) -> dict[str, str]:
    def build_key_sql(hot_key: str, default_expr: str, salt: object) -> str:
        return (
            f"CASE WHEN {sample_one_third_sql(salt)} THEN '{hot_key}' ELSE {default_expr} END"
            if skew == "keys"
            else default_expr
        )

    def build_table_sql(projection: str, hot_row: str) -> str:
        if skew == "keys":
            return f"SELECT {projection}, d FROM copies"
        return f"""SELECT {projection}, d FROM copies WHERE NOT {sample_one_third_sql(1)}
                   UNION ALL SELECT {hot_row}, DATE '2023-05-03' FROM copies WHERE {sample_one_third_sql(1)}"""

    product_id_expr = build_key_sql(
        "P0", make_ids_unique_sql("item.product_id"), "item.product_id"
    )
    return {
        "receipts": build_table_sql(
            f"""{build_key_sql("C0", make_ids_unique_sql("customer_id"), 1)} AS customer_id,
                [CASE WHEN item IS NOT NULL THEN struct_pack(price := item.price, product_id := {product_id_expr}) END
                 FOR item IN basket] AS basket,
                {build_key_sql("2023-04-15 00:00:00.000000", make_timestamps_unique_sql("date_of_purchase"), 2)} AS date_of_purchase""",
            "'C0', [struct_pack(price := 100 + i, product_id := 'P' || i) FOR i IN range(5)], '2023-05-03 21:00:00'",
        ),
        "customers": build_table_sql(
            f"{build_key_sql('C0', make_ids_unique_sql('customer_id'), 1)} AS customer_id, loyalty_score",
            "'C0', '5'",
        ),
        "products": build_table_sql(
            f"{make_ids_unique_sql('product_id')} AS product_id, product_description, product_category",
            "'P0', '', ''",
        ),
        "receipt_files": build_archive_sql(
            make_timestamps_unique_sql(make_ids_unique_sql("line")),
            "transactions/d=2023-03-01/transactions-000.json",
        ),
        "customer_files": build_archive_sql(
            make_ids_unique_sql("line"), "customers/d=2023-03-01/customers-000.csv"
        ),
        "product_files": build_archive_sql(
            make_ids_unique_sql("line"),
            "products/d=2023-03-01/products-000.csv",
            "path NOT LIKE '%-05-%'",
        ),
    }


def scale_up_datasets(
    source_dir: str, target_dir: str, num_copies: int | str, skew: str = "keys"
) -> None:
    Path(target_dir).mkdir(parents=True)
    for name, statement in build_dataset_statements(skew).items():
        source_sql = (
            f"read_parquet('{source_dir}/{name}.parquet', file_row_number = true)"
        )
        duckdb.sql(
            f"""COPY (WITH copies AS (SELECT *, unnest(range({int(num_copies)})) AS n FROM {source_sql}) {statement})
                TO '{target_dir}/{name}.parquet' (ROW_GROUP_SIZE 100000)"""
        )


if __name__ == "__main__":
    scale_up_datasets(*sys.argv[1:])
