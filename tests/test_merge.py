"""Tests for the insert-only merge, independent of table storage."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import to_multiset, session_conf
from tillhouse.operators.alignment import MergeValidationError
from tillhouse.operators.merge import insert_only
from tillhouse.storage import materialize

SCHEMA = "a string, b int, value int"
ROWS = st.lists(
    st.tuples(
        st.sampled_from([None, "", "x", "X"]),
        st.sampled_from([None, 0, 1]),
        st.integers(0, 2),
    )
)


@settings(max_examples=15, deadline=None, database=None)
@given(stored=ROWS, offered=ROWS, width=st.sampled_from([1, 2]))
def test_inserts_row_unless_full_key_exists_in_target(spark, stored, offered, width):
    target_keys = {row[:width] for row in stored if None not in row[:width]}
    target = spark.createDataFrame(stored, SCHEMA)
    source = spark.createDataFrame(offered, SCHEMA)
    expected = to_multiset(row for row in offered if row[:width] not in target_keys)
    assert to_multiset(insert_only(target, source, ["a", "b"][:width])) == expected


@pytest.mark.parametrize(
    "stored_keys", [0, 2, 18, 20], ids=["none", "few", "most", "all"]
)
@pytest.mark.parametrize(
    "null_keys", [[], [(None, 1, 0), ("x", None, 0)] * 2], ids=["filled", "nulls"]
)
@pytest.mark.parametrize(
    "broadcast_limit", ["10m", "5k", "-1"], ids=["direct", "narrowed", "shuffled"]
)
def test_all_merge_strategies_insert_same_rows(
    spark, stored_keys, null_keys, broadcast_limit
):
    source_rows = [("x", number, value) for number in range(20) for value in (0, 0, 1)]
    target_rows = [
        *(("x", number, 9) for number in range(stored_keys)),
        ("y", 19, 9),
        *null_keys,
    ]
    history = spark.range(0, 10_000, numPartitions=1).selectExpr(
        "md5(string(id))", "0", "0"
    )
    target = materialize(
        spark.createDataFrame(target_rows, SCHEMA).union(history).coalesce(1), "target"
    )
    source = materialize(
        spark.createDataFrame(source_rows + null_keys, SCHEMA).coalesce(1), "source"
    )
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert to_multiset(insert_only(target, source, ["a", "b"])) == to_multiset(
            source_rows[3 * stored_keys :] + null_keys
        )


def test_columns_and_nested_fields_match_by_name(spark):
    target = spark.createDataFrame(
        [], "id long, basket array<struct<price:long,name:string>>, note string"
    )
    source = spark.createDataFrame(
        [([("tea", 5), None], 1, 2), (None, 2, 3)],
        "basket array<struct<name:string,price:int>>, ID int, `a.b` int",
    )
    inserted = insert_only(target, source, "id", allow_new_columns=True)
    assert inserted.dtypes == [*target.dtypes, ("a.b", "int")]
    assert to_multiset(inserted) == to_multiset(
        [(1, [(5, "tea"), None], None, 2), (2, None, None, 3)]
    )


@pytest.mark.parametrize(
    ("columns", "keys", "message"),
    [
        ("id int", None, "at least one key"),
        ("id int", [], "at least one key"),
        ("id int", "code", "'code' is not among"),
        ("id int, code int", "code", "'code' is not among"),
        ("id string", "id", "id is string in the source but int"),
        ("id long", "id", "id is bigint in the source but int"),
        ("id int, brand string", "id", "no column 'brand'"),
        ("id int, basket array<struct<cost:int>>", "id", "has the fields"),
        (
            "id int, basket array<struct<price:string>>",
            "id",
            r"basket\[\].price is string",
        ),
    ],
)
def test_rejects_invalid_keys_or_incompatible_source_schema(
    spark, columns, keys, message
):
    target = spark.createDataFrame([], "id int, basket array<struct<price:int>>")
    with pytest.raises(MergeValidationError, match=message):
        insert_only(target, spark.createDataFrame([], columns), keys)
