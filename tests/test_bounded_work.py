"""Test that lookup joins avoid sorting large inputs and that aggregation task sizes stay bounded as inputs grow."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support import to_multiset, final_plan, session_conf
from tillhouse.models import repeat_purchase
from tillhouse.models.recommendations import recommend_products
from tillhouse.operators import grouping
from tillhouse.operators.merge import insert_only
from tillhouse.operators.quality import validate_items
from tillhouse.reports import sales
from tillhouse.storage import materialize
from tillhouse.tables.differences import diff_versions
from tillhouse.tables.versioned import VersionedTable

CUTOFF = date(2023, 5, 18)


@pytest.fixture(scope="module")
def receipts(spark):
    """Create 2,000 two-item receipts, 10% with the walk-in customer ID and 10% with a null customer ID."""
    df = spark.range(0, 2000, numPartitions=2).selectExpr(
        "CASE id % 10 WHEN 0 THEN 'walk-in' WHEN 1 THEN NULL ELSE concat('C', id % 499) END AS customer_id",
        "transform(array(id % 40, 40 + id % 8), n -> struct(n AS price, concat('P', n) AS product_id)) AS basket",
        "concat('2023-03-0', 1 + id % 7, ' ', id) AS date_of_purchase",
        "date_add(DATE '2023-03-10', int(id % 67)) AS d",
    )
    return materialize(df, "receipts")


@pytest.fixture(scope="module")
def lists(spark):
    """Create customer and product lookup tables of over 100 kB on disk with only 400 and 300 distinct IDs."""
    records = spark.range(6000).selectExpr(
        "id", "md5(string(id)) AS note", "DATE '2023-03-01' AS d"
    )
    customers = records.selectExpr(
        "concat('C', id % 400) AS customer_id", "string(id % 8) AS loyalty_score", "*"
    )
    products = records.selectExpr(
        "concat('P', 5 + id % 300) AS product_id",
        "string(id % 3) AS product_category",
        "*",
    )
    return materialize(customers, "customers"), materialize(products, "products")


@pytest.fixture(
    params=[("20k", "BroadcastHashJoin"), ("1k", "ShuffledHashJoin")],
    ids=["few ids", "many ids"],
)
def assert_unsorted_joins(request, spark, receipts, lists):
    broadcast_threshold, expected_join = request.param

    def check(operator):
        expected = to_multiset(operator(receipts, *lists))
        with session_conf(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
        ):
            actual = operator(receipts, *lists)
            plan = final_plan(actual)
            assert expected_join in plan and "SortMergeJoin" not in plan
            assert to_multiset(actual) == expected

    return check


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(grouping, "UNSORTED_PARTITIONS", 13)


@pytest.mark.parametrize(
    ("row_count", "tasks"), [(0, 8), (10**7, 40), (10**8, 200), (10**10, 2500)]
)
def test_partition_count_scales_with_row_count(spark, row_count, tasks):
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            grouping.repartition_by_keys(
                spark.range(5), ["id"], row_count
            ).rdd.getNumPartitions()
            == tasks
        )


@pytest.mark.parametrize(
    "key", ["customer_id", "date_of_purchase"], ids=["hot keys", "no hot key"]
)
def test_aggregate_by_key_matches_plain_group_by(receipts, key):
    def count_rows(df):
        return df.groupBy(key, "d").count()

    assert to_multiset(
        grouping.aggregate_by_key(receipts, [key], 2000, count_rows)
    ) == to_multiset(count_rows(receipts))


@pytest.mark.usefixtures("small_tasks")
def test_recommendations_are_scored_and_ranked_in_bounded_tasks(receipts):
    recommendations = recommend_products(receipts, CUTOFF)
    assert ", 13), REPARTITION_BY_NUM" in final_plan(recommendations)
    assert to_multiset(recommendations.select("place")) == {
        (rank,): 500 for rank in range(1, 11)
    }


def test_validation_avoids_sort_merge_join(assert_unsorted_joins):
    assert_unsorted_joins(validate_items)


def test_enrichment_avoids_sort_merge_join(assert_unsorted_joins):
    assert_unsorted_joins(sales.enrich_items)


@pytest.mark.parametrize("stored", [1500, 4500], ids=["few stored", "few new"])
def test_merge_prefilters_on_smaller_key_set_before_shuffle(spark, stored):
    source = spark.range(6000).selectExpr(
        "id", "IF(id % 100 = 0, NULL, md5(string(id DIV 2))) AS key"
    )
    target = materialize(source.filter(col("id") < stored), "target")
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        inserted_df = insert_only(target, source, "key")
        plan = final_plan(inserted_df)
        assert "bit_or" in plan and "SortMergeJoin" not in plan
        assert to_multiset(inserted_df.select("id")) == to_multiset(
            (row_id,) for row_id in range(6000) if row_id >= stored or row_id % 100 == 0
        )


@pytest.mark.usefixtures("small_tasks")
def test_versions_are_compared_in_bounded_tasks(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    for start in (-100, -97):
        table.replace(
            spark.range(start, start + 1100).selectExpr("IF(id < 0, NULL, id) AS id")
        )
    diff_df = diff_versions(table, 0, 1)
    assert ", 13), REPARTITION_BY_NUM" in final_plan(diff_df)
    assert to_multiset(diff_df) == to_multiset(
        [(None, -3), (1000, 1), (1001, 1), (1002, 1)]
    )


@pytest.mark.usefixtures("small_tasks")
def test_buyers_are_counted_in_bounded_tasks(receipts, lists):
    rollup = sales.compute_revenue_rollup(receipts, lists[1])
    assert ", 13), REPARTITION_BY_NUM" in final_plan(rollup)
    assert to_multiset(
        rollup.filter("grain = 'total'").select("item_count", "buyers", "revenue")
    ) == to_multiset([(4000, 500, 126_000)])


@pytest.mark.usefixtures("small_tasks")
def test_customer_snapshots_are_built_in_bounded_tasks(receipts, lists):
    snapshots = repeat_purchase._build_customer_snapshots(
        receipts, lists[0], [CUTOFF], 14
    )
    assert ", 13), REPARTITION_BY_NUM" in final_plan(snapshots)
    assert to_multiset(snapshots.select("customer_id", "past_receipts")) == to_multiset(
        receipts.dropna().groupBy("customer_id").count()
    )
