"""Test the physical plan properties that determine how jobs scale on large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    md5,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
)

from tests.support import to_multiset, final_plan, session_conf
from tillhouse.operators import queries as operators
from tillhouse.operators.clean import clean_transactions
from tillhouse.operators.lookup import find_hot_key_hashes, join_lookup
from tillhouse.operators.merge import compare_keys, insert_only
from tillhouse.plans.queries import REVENUE_BY_SCORE_AND_CATEGORY
from tillhouse.reports import sales
from tillhouse.sources.datasets import MAY, read_dataset, read_feeds, split_deliveries
from tillhouse.storage import materialize


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and lower AQE thresholds so skew is detected in small test tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with session_conf(spark, settings):
        yield spark


@pytest.fixture(params=["2000-01-01 00:00:00", None])
def hot_key(request):
    return request.param


@pytest.fixture
def skewed(as_if_large, hot_key):
    """Return 30,000 rows, a third of which are identical rows with the hot key."""
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id").cast("string"))
    return as_if_large.range(0, 30_000, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def without_adaptive_execution(spark):
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def count_rows_per_partition(df):
    return list(to_multiset(df.select(spark_partition_id())).values())


def test_aqe_splits_skewed_partitions_in_lookup_join(skewed):
    df = skewed.withColumn("value", md5(monotonically_increasing_id().cast("string")))
    assert "skew=true" in final_plan(
        join_lookup(df, skewed.groupBy("key").count(), ["key"])
    )


@pytest.mark.usefixtures("without_adaptive_execution")
def test_salting_distributes_identical_hot_key_rows(skewed, hot_key):
    joined = join_lookup(
        skewed,
        skewed.groupBy("key").count(),
        ["key"],
        hot=find_hot_key_hashes(skewed, ["key"]),
    )
    assert max(count_rows_per_partition(joined)) < 3000
    assert to_multiset(joined.select("count")) == {
        (1,): 20_000,
        (hot_key and 10_000,): 10_000,
    }


@pytest.mark.usefixtures("without_adaptive_execution")
@pytest.mark.parametrize(
    "shuffled",
    [False, True],
    ids=["equal rows from a scan", "different rows from a shuffle"],
)
def test_salting_distributes_hot_key_rows_from_a_single_partition(
    as_if_large, shuffled
):
    df = as_if_large.range(0, 30_000, numPartitions=3).withColumn(
        "key", greatest("id", lit(9999))
    )
    df = df.repartition(3, "key") if shuffled else df.drop("id")
    joined = join_lookup(
        df, df.groupBy("key").count(), ["key"], hot=find_hot_key_hashes(df, ["key"])
    )
    assert max(count_rows_per_partition(joined.filter("count > 0"))) < 2000


@pytest.mark.usefixtures("without_adaptive_execution")
@pytest.mark.parametrize(
    "stored_keys", ["^[0-9]*[0-1]$", "^[0-9]*[0-7]$"], ids=["few", "most"]
)
def test_merge_distributes_hot_key_across_partitions(skewed, stored_keys):
    target = materialize(skewed.filter(col("key").rlike(stored_keys)), "target")
    partition_sizes = count_rows_per_partition(insert_only(target, skewed, "key"))
    assert max(partition_sizes) < 3000
    assert sum(partition_sizes) == 30_000 - target.count()


def test_repeated_merge_inserts_only_null_key_rows(skewed, hot_key):
    assert insert_only(materialize(skewed, "target"), skewed, "key").count() == (
        10_000 if hot_key is None else 0
    )


@pytest.mark.usefixtures("without_adaptive_execution")
def test_revenue_by_score_salts_hot_customer_key_without_double_counting(
    spark, skewed, hot_key
):
    items = skewed.selectExpr(
        "key AS customer_id",
        "string(monotonically_increasing_id()) AS product_id",
        "2 AS price",
    )
    items.createOrReplaceTempView("transactions")
    skewed.selectExpr(
        "key AS customer_id", "7 AS loyalty_score"
    ).createOrReplaceTempView("customers")
    items.selectExpr(
        "product_id", "'food' AS product_category"
    ).createOrReplaceTempView("products")
    revenue = spark.sql(REVENUE_BY_SCORE_AND_CATEGORY)
    null_count = 0 if hot_key else 10_000
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(customer_id#\d+, salt#",
                final_plan(revenue),
            )
        )
        == 2
    )
    expected = [
        (score, "food", count, 2 * count)
        for score, count in ((7, 30_000 - null_count), (None, null_count))
    ]
    assert to_multiset(revenue) == to_multiset(row for row in expected if row[2])


@pytest.mark.usefixtures("without_adaptive_execution")
def test_purchase_counts_distribute_hot_customer_key_across_partitions(
    as_if_large, sample_dir
):
    _, customers, products = read_feeds(as_if_large, sample_dir)
    receipts = as_if_large.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 'walk-in', string(id)) AS customer_id",
        "array(struct(id AS price, md5(string(id)) AS product_id)) AS basket",
        "'2023' AS date_of_purchase",
    )
    customers_with_hot_key = customers.union(
        as_if_large.sql("SELECT 'walk-in', '7', DATE '2023-03-01'")
    )
    counts = sales.count_purchases(
        receipts, customers_with_hot_key, broadcast(products)
    )
    assert (
        max(count_rows_per_partition(counts.filter("coalesce(loyalty_score, 0) >= 0")))
        < 1500
    )
    assert to_multiset(counts.select("loyalty_score")) == {
        (7,): 10_000,
        (None,): 20_000,
    }


def test_purchase_counts_exclude_frequent_null_customers_and_keep_hot_key(as_if_large):
    receipts = as_if_large.range(10).selectExpr(
        "IF(id < 4, 'walk-in', NULL) AS customer_id",
        "array(struct(id AS price, 'P1' AS product_id)) AS basket",
        "'2023' AS date_of_purchase",
    )
    customers = as_if_large.sql(
        "SELECT 'walk-in' AS customer_id, '7' AS loyalty_score, DATE '2023-03-01' AS d"
    )
    products = as_if_large.sql(
        "SELECT 'P1' AS product_id, 'food' AS product_category, DATE '2023-03-01' AS d"
    )
    assert to_multiset(
        sales.count_purchases(receipts, customers, products)
    ) == to_multiset([("walk-in", "P1", 7, "food", 4)])


@pytest.mark.parametrize("lookup_rows", [1000, 2_000_000], ids=["small", "large"])
def test_exploded_rows_are_not_broadcast_despite_small_size_estimate(
    spark, lookup_rows
):
    exploded = spark.range(10).select(explode(sequence("id", lit(10_000))).alias("id"))
    joined = join_lookup(exploded, spark.range(lookup_rows), ["id"], "inner")
    assert "BuildLeft" not in final_plan(joined.agg(F.count("*")))


def test_lookup_join_matches_int_and_long_keys(spark):
    df = spark.sql("SELECT explode(array(1L, 9999999999L)) AS id")
    lookup = spark.sql("SELECT 1 AS id, 'one' AS name")
    assert to_multiset(join_lookup(df, lookup, ["id"])) == to_multiset(
        [(1, "one"), (9999999999, None)]
    )


def test_merge_prunes_target_scan_to_key_columns(spark, sample_dir):
    existing, source = map(
        clean_transactions,
        split_deliveries(read_dataset(spark, sample_dir, "receipts"), MAY),
    )
    target = materialize(existing, "target")
    keys = ["date_of_purchase"]
    for plan in map(
        final_plan,
        [insert_only(target, source, keys), compare_keys(source, target, keys)],
    ):
        assert "ReadSchema: struct<date_of_purchase:string>" in plan
        assert "GreaterThanOrEqual(d,2023-05-01)" in plan


def test_merge_with_few_existing_keys_avoids_source_shuffle(spark, sample_dir):
    existing, source = map(
        clean_transactions,
        split_deliveries(read_dataset(spark, sample_dir, "receipts"), MAY),
    )
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        plan = final_plan(
            insert_only(materialize(existing, "target"), source, "date_of_purchase")
        )
    assert "LeftAnti" in plan and "hashpartitioning" not in plan


def test_large_target_is_prefiltered_by_broadcast_semi_join(spark):
    comparison = compare_keys(spark.range(-2, 2), spark.range(2_000_000), ["id"])
    assert re.search("BroadcastHashJoin.*LeftSemi", final_plan(comparison))


@pytest.mark.parametrize(
    "query", [operators.profile_columns, operators.merge_key_profile]
)
def test_profile_scans_and_explodes_receipts_once(spark, sample_dir, query):
    plan = final_plan(query(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Generate explode")) == (1, 1)


def test_best_sellers_apply_window_group_limit_before_shuffle(spark, sample_dir):
    receipts, _, products = read_feeds(spark, sample_dir)
    assert re.search(
        "WindowGroupLimit.*Partial",
        final_plan(sales.rank_best_sellers(receipts, products)),
    )
