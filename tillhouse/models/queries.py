"""Entry points that run each model on a data directory. See ``sources.datasets`` for its contents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.categories import suggest_categories
from tillhouse.models.demand import forecast_demand
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.models.segments import segment_customers
from tillhouse.sources.datasets import MAY, read_dataset

# The last two weeks of deliveries are held out from training so predictions can be evaluated against them.
HOLDOUT_START = date(2023, 5, 18)


def predict_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each product that is new in May or uncategorized."""
    return suggest_categories(read_dataset(spark, data_dir, "products"), MAY)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unpurchased products for each customer."""
    return recommend_products(read_dataset(spark, data_dir, "receipts"), HOLDOUT_START)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by purchasing behaviour."""
    return segment_customers(read_dataset(spark, data_dir, "receipts"))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's probability of a repeat purchase in the last two weeks of May."""
    receipts = read_dataset(spark, data_dir, "receipts")
    customers = read_dataset(spark, data_dir, "customers")
    return predict_repeat_purchases(receipts, customers, HOLDOUT_START)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weekly sales per product for the last two weeks of May."""
    return forecast_demand(read_dataset(spark, data_dir, "receipts"), HOLDOUT_START)
