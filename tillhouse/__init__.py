"""Spark pipelines for sales feeds: ingestion, cleaning, versioned storage, reporting and prediction."""

from tillhouse.operators.clean import (
    clean_customers,
    clean_products,
    clean_transactions,
)
from tillhouse.operators.merge import insert_only
from tillhouse.plans.config import FeedConfig, JobConfig
from tillhouse.plans.sales_job import run_sales_job
from tillhouse.plans.store import SalesStore
from tillhouse.tables.exports import export, load
from tillhouse.tables.maintenance import compact, vacuum
from tillhouse.tables.rewrites import erase, merge_newer
from tillhouse.tables.versioned import VersionedTable

__all__ = [
    "FeedConfig",
    "JobConfig",
    "SalesStore",
    "VersionedTable",
    "clean_customers",
    "clean_products",
    "clean_transactions",
    "compact",
    "erase",
    "export",
    "insert_only",
    "load",
    "merge_newer",
    "run_sales_job",
    "vacuum",
]
