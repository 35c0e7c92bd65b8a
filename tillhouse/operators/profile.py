"""Data profiling for tables, columns and candidate keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.measures import total
from tillhouse.functions.text import column
from tillhouse.operators.merge import has_null_key


def column_list(schema: StructType) -> str:
    """Format the schema as comma-separated ``name:type`` pairs."""
    return ",".join(f"{field.name}:{field.dataType.simpleString()}" for field in schema)


def describe_tables(
    spark: SparkSession, names: Sequence[str] | None = None
) -> DataFrame:
    """Return row counts and catalog metadata for the named tables or views, defaulting to all the catalog lists."""
    entries = (
        spark.catalog.listTables()
        if names is None
        else [spark.catalog.getTable(name) for name in names]
    )
    profiles = [
        spark.createDataFrame(
            [],
            "dataset string, row_count bigint, is_temporary boolean, column_list string, schema_json string",
        ).limit(0)
    ]
    for name, entry in zip(names or [entry.name for entry in entries], entries):
        table = spark.table(name)
        profiles.append(
            table.agg(
                lit(name),
                count("*"),
                lit(entry.isTemporary),
                lit(column_list(table.schema)),
                lit(table.schema.json()),
            )
        )
    return reduce(DataFrame.union, profiles)


def _describe_groupings(
    df: DataFrame,
    groupings: Mapping[str, Sequence[str]],
    agg_exprs: Sequence[Column],
    build_profile: Callable[[str, Column], Column],
) -> DataFrame:
    """Return one profile row per grouping, computed in a single scan.

    ``agg_exprs`` are computed for each distinct value of each grouping. ``build_profile`` receives the grouping's
    name and a predicate that selects its aggregated rows.

    Partial aggregation reduces a hot value to one row per task before the shuffle.
    """
    columns = list(dict.fromkeys(name for keys in groupings.values() for name in keys))

    def get_grouping_id(keys: Sequence[str]) -> int:
        return sum(
            1 << i for i, name in enumerate(reversed(columns)) if name not in keys
        )

    sets_by_id = {
        get_grouping_id(keys): [*map(column, keys)] for keys in groupings.values()
    }
    grouped_df = df.groupingSets([*sets_by_id.values()], *map(column, columns)).agg(
        grouping_id().alias("_set"), *agg_exprs
    )
    profiles = (
        build_profile(name, col("_set") == get_grouping_id(keys))
        for name, keys in groupings.items()
    )
    return grouped_df.agg(array(*profiles).alias("described")).select(
        inline("described")
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count, and min and max as strings."""

    def build_profile(name: str, in_grouping: Column) -> Column:
        value, row_count = column(name), col("_copies")
        return struct(
            lit(name).alias("column_name"),
            total(when(in_grouping, row_count)).alias("row_count"),
            total(when(in_grouping & value.isNull(), row_count)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.min(value).cast("string").alias("min_value"),
            F.max(value).cast("string").alias("max_value"),
        )

    return _describe_groupings(
        df,
        {name: [name] for name in df.columns},
        [count("*").alias("_copies")],
        build_profile,
    )


def describe_keys(
    df: DataFrame, candidate_keys: Mapping[str, Sequence[str]], date_col: str = "d"
) -> DataFrame:
    """Profile each candidate key, counting null-key rows, duplicate keys and keys that span multiple days."""

    def build_profile(name: str, in_grouping: Column) -> Column:
        is_valid_key = in_grouping & ~has_null_key(candidate_keys[name])
        row_count = col("_copies")
        return struct(
            lit(name).alias("candidate"),
            total(when(in_grouping & ~is_valid_key, row_count)).alias("null_key_rows"),
            count_if(is_valid_key).alias("distinct_keys"),
            count_if(is_valid_key & (row_count > 1)).alias("repeated_keys"),
            count_if(is_valid_key & col("_spans_days")).alias("multi_day_keys"),
            coalesce(F.max(when(is_valid_key, row_count)), lit(0)).alias("max_rows"),
        )

    agg_exprs = [
        count("*").alias("_copies"),
        (F.min(date_col) < F.max(date_col)).alias("_spans_days"),
    ]
    return _describe_groupings(df, candidate_keys, agg_exprs, build_profile)


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find all values, including null, in at least ``min_share`` of the rows, and none below half that share.

    A single pass builds a fixed-size frequent-items sketch per column without shuffling any rows. A sketch
    with m counters has an error of at most 3.5 / m of the rows, here under a quarter of ``min_share``, so a
    threshold of three quarters of ``min_share`` satisfies both bounds.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(20 / min_share)
    values_df = df.select(
        *(
            column(name).cast("string").alias(f"value_{i}")
            for i, name in enumerate(columns)
        )
    )
    sketches = [
        struct(
            lit(name).alias("column_name"),
            expr(f"approx_top_k(value_{i}, {top_k}, {num_counters})").alias("top"),
        )
        for i, name in enumerate(columns)
    ]
    return (
        values_df.agg(count("*").alias("row_count"), array(*sketches).alias("sketches"))
        .select("row_count", inline("sketches"))
        .select(
            "row_count",
            "column_name",
            inline("top").alias("key_value", "estimated_items"),
        )
        .filter(col("estimated_items") >= 0.75 * min_share * col("row_count"))
        .drop("row_count")
    )
