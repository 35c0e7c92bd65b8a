"""Merge, history, maintenance and export queries over a data folder; see ``sources.datasets``.

Each query builds its tables in a new scratch folder and reads its result back from storage.
"""

from __future__ import annotations

from datetime import date, datetime, time, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import LongType, StructField

from tillhouse.functions.measures import combined_totals, item_totals
from tillhouse.operators.backfill import get_first_delivered_items
from tillhouse.operators.clean import (
    clean_customers,
    clean_products,
    clean_transactions,
    with_integer_score,
)
from tillhouse.operators.quality import deduplicate_receipts
from tillhouse.session import run_concurrently
from tillhouse.sources.archive import restore_to_scratch_folder
from tillhouse.sources.datasets import (
    APRIL,
    MAY,
    MAY_PARTITION_PREFIX,
    read_dataset,
    split_archive,
    split_deliveries,
)
from tillhouse.sources.feeds import JSON_FILE_PATTERN, receipt_schema
from tillhouse.storage import scratch_folder
from tillhouse.tables.commits import VersionUnavailable
from tillhouse.tables.differences import diff_versions
from tillhouse.tables.exports import (
    VERSIONED,
    append_to_partitions,
    export,
    export_partitions,
    load,
)
from tillhouse.tables.maintenance import compact, list_data_files, vacuum
from tillhouse.tables.rewrites import merge_newer
from tillhouse.tables.summaries import refresh_product_totals
from tillhouse.tables.versioned import VersionedTable

TILL_TIME = "date_of_purchase"
CUSTOMER_AND_TIME = ("customer_id", TILL_TIME)


def _create_scratch_path(spark: SparkSession, name: str) -> str:
    return f"{scratch_folder(spark, 'tables')}/{name}"


def _create_scratch_table(
    spark: SparkSession, name: str = "transactions"
) -> VersionedTable:
    return VersionedTable(spark, _create_scratch_path(spark, name))


def _read_item_batches(
    spark: SparkSession, data_dir: str, *cuts: date
) -> list[DataFrame]:
    return [
        clean_transactions(batch_df)
        for batch_df in split_deliveries(
            read_dataset(spark, data_dir, "receipts"), *cuts
        )
    ]


def _build_merged_table(
    spark: SparkSession, data_dir: str, *cuts: date
) -> VersionedTable:
    """Build a transactions table with one version per delivery date range."""
    table = _create_scratch_table(spark)
    for items_df in _read_item_batches(spark, data_dir, *cuts):
        table.merge(items_df, TILL_TIME)
    return table


def _version_column(number: int) -> Column:
    return lit(number).cast("long").alias("version")


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge May's items into the earlier ones on purchase time; return each row with the version that inserted it."""
    return _build_merged_table(spark, data_dir, MAY).load(version_column="version")


def merge_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge on customer and purchase time, quarantining null keys so that repeated loads are idempotent."""
    before_may_df, _ = _read_item_batches(spark, data_dir, MAY)
    all_items_df = clean_transactions(read_dataset(spark, data_dir, "receipts"))
    table = _create_scratch_table(spark)
    for items_df in (before_may_df, all_items_df, all_items_df):
        table.merge(items_df, CUSTOMER_AND_TIME, null_keys="reject")
    return table.load()


def merge_rejected_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items quarantined for null keys by two merges on customer and purchase time, tagged by version."""
    table = _create_scratch_table(spark)
    for items_df in _read_item_batches(spark, data_dir, MAY):
        table.merge(items_df, CUSTOMER_AND_TIME, null_keys="reject")
    rejected_dfs = [
        table.rejected(version).select("*", _version_column(version))
        for version in range(table.log.length())
    ]
    return reduce(DataFrame.union, rejected_dfs)


def merge_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the table in a single commit, with the same result as one merge per delivery day."""
    table = _create_scratch_table(spark)
    table.merge(
        get_first_delivered_items(read_dataset(spark, data_dir, "receipts")), TILL_TIME
    )
    return table.load()


def merge_update_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest row per customer, with April's batch arriving after May's, followed by a full replay."""
    scores_df = with_integer_score(read_dataset(spark, data_dir, "customers"))
    (march_df, april_df, may_df), table = split_deliveries(
        scores_df, APRIL, MAY
    ), _create_scratch_table(spark, "customers")
    for batch_df in (march_df, may_df, april_df, scores_df):
        merge_newer(
            table,
            batch_df.withColumnRenamed("d", "score_day"),
            "customer_id",
            newer_by="score_day",
        )
    return table.load(version_column="last_version")


def write_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt four invalid writes and one valid write of May's customers; report each outcome and the table state."""
    before_may_df, may_df = split_deliveries(
        read_dataset(spark, data_dir, "customers"), MAY
    )
    table = _create_scratch_table(spark, "customers")
    cleaned_df = clean_customers(may_df)
    export(clean_customers(before_may_df), table.path, VERSIONED, "customer_id")

    def attempt_write(
        name: str, df: DataFrame, file_format: str, key: str | None
    ) -> DataFrame:
        message = None
        try:
            export(df, table.path, file_format, key)
        except ValueError as error:
            message = str(error)
        return table.load().agg(
            lit(name).alias("attempt"),
            lit(message is None).alias("accepted"),
            _version_column(table.snapshot().version),
            count("*").alias("row_count"),
            lit(message).cast("string").alias("message"),
        )

    outcomes = [
        attempt_write("no_key", cleaned_df, VERSIONED, None),
        attempt_write("unknown_key", cleaned_df, VERSIONED, "card_number"),
        attempt_write("type_conflict", may_df.drop("d"), VERSIONED, "customer_id"),
        attempt_write("unknown_format", cleaned_df, "spreadsheet", "customer_id"),
        attempt_write("valid", cleaned_df, VERSIONED, "customer_id"),
    ]
    return reduce(DataFrame.union, outcomes)


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit history of three monthly loads and a fourth load that inserts no rows."""
    table = _build_merged_table(spark, data_dir, APRIL, MAY)
    items_df = clean_transactions(read_dataset(spark, data_dir, "receipts"))
    table.merge(items_df.filter(col(TILL_TIME).isNotNull()), TILL_TIME)
    return table.history().drop("rejected_rows", "table_rows")


def table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue as of each monthly load, showing how late-arriving receipts restate it."""
    table = _build_merged_table(spark, data_dir, APRIL, MAY)
    snapshots = [
        table.load(version).select(_version_column(version), "date", "price")
        for version in range(table.log.length())
    ]
    return (
        reduce(DataFrame.union, snapshots)
        .groupBy("version", "date")
        .agg(*item_totals())
    )


def table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows inserted since the first monthly load."""
    return _build_merged_table(spark, data_dir, APRIL, MAY).changes(after=0)


def table_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back May's merge on purchase time and rerun it on customer and time; return totals for each version."""
    table = _build_merged_table(spark, data_dir, MAY)
    table.restore(0)
    table.merge(_read_item_batches(spark, data_dir, MAY)[1], CUSTOMER_AND_TIME)

    def compute_totals(number: int) -> DataFrame:
        operation = lit(table.snapshot(number).operation).alias("operation")
        return table.load(number).agg(
            _version_column(number), operation, *item_totals()
        )

    return reduce(DataFrame.union, map(compute_totals, range(table.log.length())))


def table_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff a merged table against a rebuild from deduplicated receipts, which drops resent items and adds missed purchases."""
    table = _build_merged_table(spark, data_dir, MAY)
    commit = table.replace(
        clean_transactions(
            deduplicate_receipts(read_dataset(spark, data_dir, "receipts"))
        )
    )
    return diff_versions(table, commit.read_version, commit.version)


def table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct key count, revenue and file count before and after compaction."""
    table = _build_merged_table(spark, data_dir, APRIL, MAY)
    commit = compact(table)

    def compute_metrics(number: int) -> DataFrame:
        return (
            table.load(number)
            .groupBy(TILL_TIME)
            .agg(*item_totals())
            .agg(*combined_totals(), count(TILL_TIME).alias("distinct_keys"))
            .select(
                _version_column(number),
                col("item_count").alias("row_count"),
                "distinct_keys",
                "revenue",
            )
            .withColumn(
                "file_count", list_data_files(table, number).agg(count("*")).scalar()
            )
        )

    return compute_metrics(commit.read_version).union(compute_metrics(commit.version))


def table_vacuum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three rebuilds and a merge on different dates, then vacuum and report which versions remain readable."""
    last_rebuild_date = date(2023, 5, 28)
    path = _create_scratch_path(spark, "transactions")

    def open_with_fixed_clock(day: date) -> VersionedTable:
        return VersionedTable(
            spark, path, clock=lambda: datetime.combine(day, time(), timezone.utc)
        )

    for day in (APRIL, MAY, last_rebuild_date):
        open_with_fixed_clock(day).replace(_read_item_batches(spark, data_dir, day)[0])
    open_with_fixed_clock(date(2023, 6, 1)).merge(
        _read_item_batches(spark, data_dir, last_rebuild_date)[1], TILL_TIME
    )
    table = open_with_fixed_clock(date(2023, 6, 2))
    vacuum(table)

    def get_version_status(number: int) -> DataFrame:
        try:
            return table.load(number).agg(
                _version_column(number), lit(True), count("*")
            )
        except VersionUnavailable:
            return spark.range(0, 1, numPartitions=1).select(
                _version_column(number), lit(False), lit(None).cast("long")
            )

    return reduce(
        DataFrame.union, map(get_version_status, range(table.log.length()))
    ).toDF("version", "readable", "row_count")


def incremental_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh per-product totals over three monthly loads; repeating the last refresh is a no-op."""
    transactions = _create_scratch_table(spark)
    summary = _create_scratch_table(spark, "product_totals")
    for items_df in _read_item_batches(spark, data_dir, APRIL, MAY):
        refresh_product_totals(
            transactions, summary, transactions.merge(items_df, TILL_TIME).version
        )
    refresh_product_totals(transactions, summary)
    return summary.load()


def export_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export pre-May products, overwrite them with all products and read the result back, in each of three formats."""
    products_df = read_dataset(spark, data_dir, "products")
    before_may_df = clean_products(split_deliveries(products_df, MAY)[0])
    all_products_df = clean_products(products_df)

    def export_and_load(file_format: str) -> DataFrame:
        path = _create_scratch_path(spark, file_format)
        export(before_may_df, path, file_format)
        export(all_products_df, path, file_format)
        return load(spark, path, file_format).select(
            lit(file_format).alias("file_format"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, export_and_load, ("parquet", "json", "csv")).values(),
    )


def export_by_purchase_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export by purchase date, then rewrite only the partitions affected by May's batch; report totals per partition."""
    before_may_df, may_df = _read_item_batches(spark, data_dir, MAY)
    path = _create_scratch_path(spark, "items_by_date")
    export_partitions(before_may_df, path, "date")
    may_export = append_to_partitions(may_df, path)
    exported_df = load(spark, path, "parquet", number_column="export_number")
    return exported_df.groupBy("date").agg(
        *item_totals(), (F.min("export_number") == may_export.number).alias("rewritten")
    )
