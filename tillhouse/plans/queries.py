"""End-to-end queries that run the sales job or its stages on a data directory; see ``sources.datasets``.

Each query starts with empty storage in a new scratch folder and returns results from the stored data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tillhouse import storage
from tillhouse.functions.measures import total
from tillhouse.operators.clean import ITEM_COLUMNS, clean_transactions
from tillhouse.operators.dimensions import find_lapsed_customers
from tillhouse.operators.merge import has_null_key
from tillhouse.operators.profile import describe_tables
from tillhouse.plans.config import JobConfig
from tillhouse.plans.sales_job import ingest_new_receipts, run_sales_job
from tillhouse.plans.store import TABLE_NAMES, Feeds, SalesStore, clean_feeds
from tillhouse.session import run_concurrently
from tillhouse.sources.archive import restore_to_scratch_folder, restore_files
from tillhouse.sources.datasets import (
    MAY,
    MAY_PARTITION_PREFIX,
    read_archives,
    read_dataset,
    read_feeds,
    split_archive,
    split_deliveries,
)
from tillhouse.sources.feeds import (
    CSV_FILE_PATTERN,
    CUSTOMER_COLUMNS,
    EXTRA_FIELDS_COLUMN,
    PRODUCT_COLUMNS,
)
from tillhouse.sources.lines import read_lines
from tillhouse.tables.catalog import create_database, publish_tables, register_views
from tillhouse.tables.exports import export, load
from tillhouse.tables.maintenance import find_oldest_readable_version

NEWEST_ITEMS = """
    SELECT * FROM transactions
    ORDER BY date DESC NULLS LAST, date_of_purchase DESC NULLS LAST,
             customer_id NULLS LAST, product_id NULLS LAST, price NULLS LAST
    LIMIT 20
"""

# Pre-aggregate before each join, so a hot key such as a walk-in card has at most one row per product. To reduce skew,
# salt the 200 most frequent ids (including null) into 64 buckets by product and replicate their scores to each bucket.
REVENUE_BY_SCORE_AND_CATEGORY = """
    WITH busiest AS (
        SELECT customer_id AS busy_id, 64 AS salts
        FROM transactions GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 200
    ), scores AS (
        SELECT customer_id, max(loyalty_score) AS loyalty_score
        FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id
    ), salted_scores AS (
        SELECT /*+ BROADCAST(busiest) */ scores.*, explode(sequence(0, coalesce(salts, 1) - 1)) AS salt
        FROM scores LEFT JOIN busiest ON customer_id <=> busy_id
    ), categories AS (
        SELECT product_id, min(product_category) AS product_category
        FROM products GROUP BY product_id
    ), by_customer AS (
        SELECT customer_id, product_id, count(*) AS item_count, sum(price) AS revenue
        FROM transactions GROUP BY customer_id, product_id
    ), salted_totals AS (
        SELECT /*+ BROADCAST(busiest) */ by_customer.*, pmod(hash(product_id), coalesce(salts, 1)) AS salt
        FROM by_customer LEFT JOIN busiest ON customer_id <=> busy_id
    ), by_score AS (
        SELECT loyalty_score, product_id, sum(item_count) AS item_count, sum(revenue) AS revenue
        FROM salted_totals LEFT JOIN salted_scores USING (customer_id, salt)
        GROUP BY loyalty_score, product_id
    )
    SELECT loyalty_score, product_category, sum(item_count) AS item_count, coalesce(sum(revenue), 0) AS revenue
    FROM by_score LEFT JOIN categories USING (product_id)
    GROUP BY loyalty_score, product_category
"""


def _read_feeds_by_table(spark: SparkSession, data_dir: str) -> Feeds:
    return dict(zip(TABLE_NAMES, read_feeds(spark, data_dir)))


def _split_feeds_at_may(spark: SparkSession, data_dir: str) -> list[Feeds]:
    splits = zip(*(split_deliveries(df, MAY) for df in read_feeds(spark, data_dir)))
    return [dict(zip(TABLE_NAMES, split)) for split in splits]


def _create_scratch_store(spark: SparkSession) -> SalesStore:
    return SalesStore(spark, storage.scratch_folder(spark, "store"))


def _build_label_columns(name: str, version: int) -> list[Column]:
    return [lit(name).alias("table_name"), lit(version).cast("long").alias("version")]


def _create_config_file(
    spark: SparkSession, plain_formats: Mapping[str, str] | None = None
) -> str:
    """Write a job config with its own landing folders and store, and return its path."""
    job_dir = storage.scratch_folder(spark, "sales-job")
    config = {
        "feeds": {name: {"path": f"{job_dir}/landing/{name}"} for name in TABLE_NAMES},
        "store": f"{job_dir}/store",
        "exports": {
            name: {"format": fmt, "path": f"{job_dir}/{name}"}
            for name, fmt in (plain_formats or {}).items()
        },
    }
    storage.create_text(spark, f"{job_dir}/sales_job.json", json.dumps(config))
    return f"{job_dir}/sales_job.json"


def _restore_to_landing(
    spark: SparkSession, archives: Feeds, config: JobConfig
) -> None:
    run_concurrently(
        spark,
        lambda name: restore_files(archives[name], config.feeds[name].path),
        archives,
    )


def _run_after_each_delivery(
    spark: SparkSession, *deliveries: Sequence[DataFrame]
) -> DataFrame:
    """Restore each delivery's three archives and run the job with a shared config. Return the last query result."""
    config = JobConfig.from_file(spark, _create_config_file(spark))
    for archives in deliveries:
        _restore_to_landing(spark, dict(zip(TABLE_NAMES, archives)), config)
        result = run_sales_job(spark, config)
    return result.answer.select(*ITEM_COLUMNS)


def sales_job_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored transactions after one end-to-end run, from source files to SQL."""
    return _run_after_each_delivery(spark, read_archives(spark, data_dir))


def sales_job_next_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job before and after May's files land, and return the stored transactions."""
    earlier, later = zip(
        *(
            split_archive(archive, MAY_PARTITION_PREFIX)
            for archive in read_archives(spark, data_dir)
        )
    )
    return _run_after_each_delivery(spark, earlier, later)


def sales_job_new_files_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored transactions after two incremental loads. The second reads only May's files."""
    config = JobConfig.from_file(spark, _create_config_file(spark))
    for delivery in split_archive(
        read_dataset(spark, data_dir, "receipt_files"), MAY_PARTITION_PREFIX
    ):
        restore_files(delivery, config.feeds["transactions"].path)
        ingest_new_receipts(spark, config).awaitTermination()
    return (
        SalesStore(spark, config.store)
        .tables["transactions"]
        .load()
        .select(*ITEM_COLUMNS)
    )


def sales_job_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's commit metrics for two runs on the same input. The second inserts only null-key rows."""
    store = _create_scratch_store(spark)
    cleaned_feeds = clean_feeds(_read_feeds_by_table(spark, data_dir))
    store.merge(cleaned_feeds)
    store.merge(cleaned_feeds)
    commit_metrics = [
        table.load(commit.version).agg(
            *_build_label_columns(name, commit.version),
            lit(commit.operation).alias("operation"),
            lit(commit.source_rows).cast("long").alias("source_rows"),
            lit(commit.inserted_rows).cast("long").alias("inserted_rows"),
            count("*").alias("table_rows"),
        )
        for name, table in store.tables.items()
        for commit in map(table.snapshot, range(table.log.length()))
    ]
    return reduce(DataFrame.union, commit_metrics)


def sales_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the tables a new reader sees when May's run stops after its first commit, and after a retry."""
    store_dir = storage.scratch_folder(spark, "store")
    earlier, later = map(clean_feeds, _split_feeds_at_may(spark, data_dir))

    def summarize_tables(stage: str) -> list[DataFrame]:
        reader = SalesStore(spark, store_dir)
        return [
            table.load().agg(
                lit(name).alias("table_name"),
                lit(stage).alias("stage"),
                lit(table.snapshot().version).cast("long").alias("version"),
                count("*").alias("row_count"),
                count_if(has_null_key(reader.keys[name])).alias("null_key_rows"),
            )
            for name, table in reader.tables.items()
        ]

    store = SalesStore(spark, store_dir)
    store.merge(earlier, run_number=1)
    store.commit(
        {"transactions": store.stage_merge(later, run_number=2)["transactions"]}
    )
    interrupted_summaries = summarize_tables("stopped")
    SalesStore(spark, store_dir).merge(later, run_number=2)
    return reduce(DataFrame.union, interrupted_summaries + summarize_tables("finished"))


def sales_job_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count and columns before and after the full cleaned feed overwrites raw records."""
    store = _create_scratch_store(spark)
    store.replace(_split_feeds_at_may(spark, data_dir)[0])
    store.replace(clean_feeds(_read_feeds_by_table(spark, data_dir)))

    def summarize_version(name: str, version: int) -> DataFrame:
        df = store.tables[name].load(version)
        column_names = lit(",".join(df.columns)).alias("column_names")
        return df.agg(
            *_build_label_columns(name, version),
            count("*").alias("row_count"),
            column_names,
        )

    return reduce(
        DataFrame.union,
        (
            summarize_version(name, version)
            for name in TABLE_NAMES
            for version in (0, 1)
        ),
    )


def sales_job_weekly_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count, oldest readable version and vacuumed file count over five weekly runs.

    The third run is a full refresh. The last can delete expired files because all runs share one process,
    as they would under a long-lived scheduler.
    """
    config_path = _create_config_file(spark)
    raw_feeds = _read_feeds_by_table(spark, data_dir)
    table_stats = []
    start_times = [
        datetime(2023, 5, 4, tzinfo=timezone.utc) + timedelta(weeks=week)
        for week in range(5)
    ]
    for start in start_times:
        available_feeds = {
            name: split_deliveries(df, start.date())[0]
            for name, df in raw_feeds.items()
        }
        records = raw_feeds if start == start_times[-1] else available_feeds
        result = run_sales_job(
            spark,
            config_path,
            records=records,
            full_refresh=start == start_times[2],
            clock=lambda now=start: now,
        )
        tables = JobConfig.from_file(spark, config_path).open_store(spark).tables
        for name, report in result.tables.items():
            oldest_version = find_oldest_readable_version(tables[name])
            table_stats.append(
                (
                    name,
                    report.commit.version,
                    report.commit.table_rows,
                    oldest_version,
                    report.vacuum.removed_files,
                )
            )
    schema = "table_name string, version long, row_count long, oldest_readable long, deleted_files long"
    return spark.createDataFrame(table_stats, schema)


def sales_job_plain_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all three tables after two runs that export them as ORC, text and XML instead of merging."""
    config_path = _create_config_file(
        spark, {"transactions": "orc", "customers": "text", "products": "xml"}
    )
    for records in (
        _split_feeds_at_may(spark, data_dir)[0],
        _read_feeds_by_table(spark, data_dir),
    ):
        run_sales_job(spark, config_path, records=records)
    exported_dfs = JobConfig.from_file(spark, config_path).open_store(spark).load()
    labeled_dfs = (
        exported_dfs[name].select(lit(name).alias("table_name"), "*")
        for name in TABLE_NAMES
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


def erase_lapsed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers not seen since May, then return record counts, item counts and revenue per customer.

    Transactions of erased customers are anonymized and retained.
    """
    receipts, customers, _ = read_feeds(spark, data_dir)
    store = _create_scratch_store(spark)
    store.merge(clean_feeds({"transactions": receipts, "customers": customers}))
    store.erase_customers(find_lapsed_customers(receipts, customers, MAY))
    items = (
        store.tables["transactions"]
        .load()
        .select("customer_id", "price", lit(True).alias("is_item"))
    )
    customer_records = (
        store.tables["customers"].load().select("customer_id", lit(None), lit(False))
    )
    count_exprs = count_if(~col("is_item")).alias("customer_rows"), count_if(
        "is_item"
    ).alias("item_count")
    return (
        items.union(customer_records)
        .groupBy("customer_id")
        .agg(*count_exprs, total("price").alias("revenue"))
    )


def publish_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned feeds to a new database. Republishing May's rows under the same names is a no-op."""
    database = f"sales_{uuid.uuid4().hex}"
    create_database(spark, database)
    publish_tables(spark, clean_feeds(_read_feeds_by_table(spark, data_dir)), database)
    publish_tables(
        spark, clean_feeds(_split_feeds_at_may(spark, data_dir)[1]), database
    )
    return spark.table(f"{database}.transactions")


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the cleaned feeds as views, then write and return a profile of each view's size and schema."""
    register_views(clean_feeds(_read_feeds_by_table(spark, data_dir)))
    profiles = describe_tables(spark, TABLE_NAMES)
    path = f"{storage.scratch_folder(spark, 'profiles')}/tables"
    export(profiles, path, "json")
    return load(spark, path, "json", profiles.schema)


def preview_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent cleaned line items using Spark SQL."""
    register_views(
        {"transactions": clean_transactions(read_dataset(spark, data_dir, "receipts"))}
    )
    return spark.sql(NEWEST_ITEMS)


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = REVENUE_BY_SCORE_AND_CATEGORY
) -> DataFrame:
    """Store the cleaned feeds and run a SQL statement against ``transactions``, ``customers`` and ``products``."""
    store = _create_scratch_store(spark)
    store.merge(clean_feeds(_read_feeds_by_table(spark, data_dir)))
    return store.sql(statement)
