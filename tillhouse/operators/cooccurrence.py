"""Exact co-occurrence counts for product pairs that meet a minimum support (number of shared baskets).

Pair generation is quadratic in basket size, so all pairs are generated only for baskets of up to
``MAX_SHORT_BASKET_SIZE`` products, which bounds the work per item. Longer baskets use a prefix filter
(Chaudhuri, Ganti and Kaushik, 2006). Each product is deferred in its longest baskets, always in fewer
baskets than the minimum support. Any frequent pair must therefore still occur in a basket where neither
product is deferred, so no pair is missed even though the longest baskets generate no pairs. Deferred
baskets are checked afterwards, only for candidate pairs that could still reach the minimum support.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    floor,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    to_json,
    unhex,
    when,
)

from tillhouse.functions.measures import total
from tillhouse.operators.lookup import find_hot_key_hashes, join_lookup
from tillhouse.session import shuffle_partitions
from tillhouse.storage import materialize, materialize_with_count

MAX_SHORT_BASKET_SIZE = 32
TILE_SIZE = 256
MAX_DEFERRED_BASKETS = 4
PAIR_COLUMNS = ["product_a", "product_b"]


def extract_product_sets(receipts: DataFrame, *keep: str) -> DataFrame:
    """Extract each receipt's sorted, distinct, non-null product IDs as ``products``, skipping receipts with none."""
    product_ids = array_except("basket.product_id", array(lit(None).cast("string")))
    non_empty_receipts = receipts.filter(array_max("basket.product_id").isNotNull())
    return non_empty_receipts.select(*keep, sort_array(product_ids).alias("products"))


def _generate_short_basket_pairs(baskets: DataFrame) -> DataFrame:
    subsequent_products = F.slice("products", col("place") + 2, size("products"))
    return baskets.select(
        "products", posexplode("products").alias("place", "product_a")
    ).select(
        "product_a",
        explode(subsequent_products).alias("product_b"),
        lit(1).cast("long").alias("copies"),
    )


def _explode_long_baskets(
    baskets: DataFrame, max_deferred: int, tile_side: int
) -> DataFrame:
    """Explode distinct long baskets by product, deferring each (``aside``) in at most ``max_deferred`` baskets."""
    basket_items = (
        baskets.groupBy("products")
        .agg(count("*").alias("copies"))
        .withColumns(
            {
                "basket": unhex(sha2(to_json("products"), 256)),
                "length": size("products"),
            }
        )
        .select(
            "basket",
            "length",
            "copies",
            posexplode("products").alias("place", "product"),
        )
    )
    longest_first = Window.partitionBy("product").orderBy(desc("length"), "basket")
    deferred_items = (
        basket_items.withColumn("rank", row_number().over(longest_first))
        .filter(col("rank") <= max_deferred)
        .withColumn("used", F.sum("copies").over(longest_first))
        .filter(col("used") <= max_deferred)
        .select("basket", "product", lit(True).alias("aside"))
    )
    return basket_items.join(deferred_items, ["basket", "product"], "left").select(
        "basket",
        "product",
        "copies",
        floor(col("place") / tile_side).alias("block"),
        col("aside").isNotNull().alias("aside"),
    )


def _generate_long_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate pairs of non-deferred products in bounded-size tiles distributed across all partitions."""
    active_items = basket_items.filter(~col("aside"))
    blocks = active_items.groupBy("basket", "copies", "block").agg(
        collect_list("product").alias("ids")
    )
    earlier_blocks = explode(sequence(lit(0), "block")).alias("block")
    tiles = blocks.select("basket", earlier_blocks, col("ids").alias("later_ids"))
    return (
        join_lookup(tiles, blocks, ["basket", "block"], "inner")
        .repartition(
            shuffle_partitions(basket_items.sparkSession),
            "basket",
            "block",
            array_min("later_ids"),
        )
        .select("copies", "later_ids", explode("ids").alias("product_a"))
        .select("product_a", explode("later_ids").alias("product_b"), "copies")
        .filter(col("product_a") < col("product_b"))
    )


def _add_deferred_basket_counts(
    counts: DataFrame, basket_items: DataFrame, min_support: int, max_deferred: int
) -> DataFrame:
    """Add deferred baskets to the pair counts.

    A pair's count cannot increase by more than ``max_deferred`` or either product's number of long baskets.
    """
    product_stats = basket_items.groupBy("product").agg(
        least(F.sum("copies"), lit(max_deferred)).alias("gain"),
        collect_list(when(col("aside"), col("basket"))).alias("aside"),
    )
    counts = materialize(
        counts.filter(col("together") + max_deferred >= min_support), "pair-counts"
    )
    hot_key_hashes = {
        side: find_hot_key_hashes(counts, [side]) for side in PAIR_COLUMNS
    }
    for side in PAIR_COLUMNS:
        counts = (
            join_lookup(
                counts,
                product_stats.withColumnRenamed("product", side),
                [side],
                hot=hot_key_hashes[side],
            )
            .filter(col("together") + coalesce("gain", lit(0)) >= min_support)
            .withColumnRenamed("aside", f"{side}_aside")
            .drop("gain")
        )
    is_a_deferred = array_contains("product_a_aside", col("basket"))
    probe_product = when(is_a_deferred, col("product_b")).otherwise(col("product_a"))
    probes = counts.withColumn(
        "basket", explode_outer(array_union("product_a_aside", "product_b_aside"))
    ).select(*PAIR_COLUMNS, "together", "basket", probe_product.alias("product"))
    join_keys = ["basket", "product"]
    return (
        join_lookup(
            probes,
            basket_items.select(*join_keys, "copies"),
            join_keys,
            hot=find_hot_key_hashes(probes, join_keys),
        )
        .groupBy(*PAIR_COLUMNS)
        .agg((F.max("together") + total("copies")).alias("together"))
    )


def count_pairs(
    baskets: DataFrame,
    min_support: int,
    max_short_size: int = MAX_SHORT_BASKET_SIZE,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Count product pairs that occur in at least ``min_support`` baskets.

    Takes the output of ``extract_product_sets``. Returns ``product_a`` < ``product_b`` and their count, ``together``.
    """
    is_short = size("products") <= max_short_size
    max_deferred = min(min_support - 1, MAX_DEFERRED_BASKETS)
    basket_items, long_item_count = materialize_with_count(
        _explode_long_baskets(baskets.filter(~is_short), max_deferred, tile_side),
        "long-baskets",
    )
    pairs = _generate_short_basket_pairs(baskets.filter(is_short))
    if long_item_count:
        pairs = pairs.union(_generate_long_basket_pairs(basket_items))
    counts = pairs.groupBy(*PAIR_COLUMNS).agg(F.sum("copies").alias("together"))
    if long_item_count:
        counts = _add_deferred_basket_counts(
            counts, basket_items, min_support, max_deferred
        )
    return counts.filter(col("together") >= min_support)
