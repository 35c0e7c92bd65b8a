"""Expose DataFrames to Spark SQL as session-scoped temporary views or shared managed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_concurrently


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view, replacing any existing view with the same name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist. Managed tables are stored under ``location`` (default: the warehouse)."""
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)" + (
        " LOCATION :location" if location else ""
    )
    spark.sql(statement, {"name": name, "location": location})


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    database: str = "default",
    file_format: str = "parquet",
) -> None:
    """Save each DataFrame as a managed table. Existing tables are skipped without computing the DataFrame.

    ``file_format="hive"`` requires a session with Hive support.
    """

    def publish_table(name: str) -> None:
        tables[name].write.format(file_format).mode("ignore").saveAsTable(
            f"{database}.{name}"
        )

    run_concurrently(spark, publish_table, tables)
