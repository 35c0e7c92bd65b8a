"""Compare sketch-based approximate reports with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from tests.support import duckdb_rows
from tillhouse.operators.duckdb_sql import CLEANED_ITEMS
from tillhouse.operators.queries import approx_hot_keys
from tillhouse.reports.duckdb_sql import ENRICHED_ITEMS
from tillhouse.reports.queries import approx_active_buyers, approx_price_quantiles


def test_active_buyers_are_within_five_percent(spark, data_dir):
    buyers = defaultdict(set)
    for day, customer in duckdb_rows(
        f"SELECT date, customer_id FROM ({CLEANED_ITEMS})", data_dir
    ):
        if None not in (day, customer):
            buyers[day].add(customer)
    estimates = approx_active_buyers(spark, data_dir).collect()
    assert sorted(row.date for row in estimates) == sorted(buyers)
    for row in estimates:
        window_buyers = set().union(
            *(
                customers
                for day, customers in buyers.items()
                if 0 <= (row.date - day).days < 28
            )
        )
        for estimate, exact_count in [
            (row.buyers_day, len(buyers[row.date])),
            (row.buyers_28_days, len(window_buyers)),
        ]:
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_hot_keys_include_frequent_values_and_exclude_rare_values(spark, data_dir):
    hot_keys = approx_hot_keys(spark, data_dir).collect()
    for name in ("customer_id", "product_id", "date_of_purchase"):
        exact_counts = Counter(
            value
            for (value,) in duckdb_rows(
                f"SELECT {name} FROM ({CLEANED_ITEMS})", data_dir
            )
        )
        total_items = exact_counts.total()
        estimates = {
            row.key_value: row.estimated_items
            for row in hot_keys
            if row.column_name == name
        }
        assert {
            value
            for value, count in exact_counts.items()
            if count >= 0.01 * total_items
        } <= estimates.keys()
        for value, estimate in estimates.items():
            assert (
                exact_counts[value]
                >= 0.005 * total_items
                >= abs(estimate - exact_counts[value])
            )


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    sql = f"""
        SELECT product_category, list(price ORDER BY price) FROM ({ENRICHED_ITEMS})
        WHERE price IS NOT NULL GROUP BY product_category"""
    prices_by_category = dict(duckdb_rows(sql, data_dir))
    estimates = approx_price_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(prices_by_category)
    for row in estimates:
        prices = prices_by_category[row.product_category]
        assert row.item_count == len(prices)
        for quantile, price in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert price in prices
            assert bisect_left(prices, price) <= (quantile + 0.002) * len(prices)
            assert bisect_right(prices, price) >= (quantile - 0.002) * len(prices)
