"""Recommending products that go with what a customer buys, backed by what sells in general.

A product's score is its boost from the customer's purchases plus a part for its popularity. The top
places by that score are exact although not every product is scored for every customer: without a
boost, only the most popular unbought products can win. For most customers a short list of best sellers
holds enough of those. Only who uses it up goes further, to at most n + places ranks for n bought products.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    stack,
    struct,
    transform,
    when,
)

from tillhouse.functions.measures import total
from tillhouse.operators.cooccurrence import count_pairs, extract_product_sets
from tillhouse.operators.grouping import repartition_by_keys, split_hot_keys
from tillhouse.operators.lookup import (
    find_hot_key_hashes_from_counts,
    join_lookup,
    key_hash,
)
from tillhouse.operators.ranking import numbered_copies, with_rank
from tillhouse.session import fits_broadcast, shuffle_partitions
from tillhouse.storage import materialize, materialize_with_count

# One product boosts another if they share this many baskets, and this part of the first one's baskets.
MIN_BASKETS = 5
MIN_CONFIDENCE = 0.05
POPULARITY_WEIGHT = 0.5
# The short list of best sellers is this many times as long as a customer's recommendations.
SHORT_LIST_FACTOR = 10
# An estimate that only sizes the tasks that rank the offers.
CANDIDATES_PER_PURCHASE = 3


def _mine_association_rules(baskets: DataFrame, popularity: DataFrame) -> DataFrame:
    """How much likelier a basket holds ``suggested`` if it holds ``product_id``."""
    both_ways = stack(lit(2), "product_a", "product_b", "product_b", "product_a").alias(
        "product_id", "suggested"
    )
    rules = count_pairs(baskets, MIN_BASKETS).select(both_ways, "together")
    best_selling = find_hot_key_hashes_from_counts(
        popularity, ["product_id"], "baskets"
    )
    shares = popularity.select(col("product_id").alias("suggested"), "share")
    rules = join_lookup(
        rules,
        popularity.select("product_id", "baskets"),
        ["product_id"],
        hot=best_selling,
    )
    rules = join_lookup(rules, shares, ["suggested"], hot=best_selling)
    confidence = col("together") / col("baskets")
    return rules.filter(
        (confidence >= MIN_CONFIDENCE) & (confidence > col("share"))
    ).select(
        "product_id", "suggested", "share", (confidence - col("share")).alias("boost")
    )


def _count_purchases(baskets: DataFrame, basket_total: int) -> DataFrame:
    """In how many baskets a customer bought a product, as ``times``, and their sum for the customer, ``all_times``."""

    def counted(rows: DataFrame) -> DataFrame:
        items = rows.select("customer_id", explode("products").alias("product_id"))
        return items.groupBy("customer_id", "product_id").agg(count("*").alias("times"))

    usual, hot = split_hot_keys(baskets, ["customer_id"])
    hot_totals = hot.groupBy("customer_id").agg(
        F.sum(size("products")).alias("all_times")
    )
    return (
        counted(repartition_by_keys(usual, ["customer_id"], basket_total))
        .withColumn("all_times", F.sum("times").over(Window.partitionBy("customer_id")))
        .unionByName(counted(hot).join(broadcast(hot_totals), "customer_id"))
    )


def _build_candidate(
    product: str, share: str | None = None, boost: str | None = None
) -> Column:
    """An offer without a ``share`` marks a product as bought."""
    share, boost = (
        col(name) if name else lit(None).cast("double") for name in (share, boost)
    )
    return struct(
        col(product).alias("product_id"), share.alias("share"), boost.alias("boost")
    )


def _build_rule_candidates(
    bought: DataFrame, rules: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Each purchase with its ``offers``: its own mark, and what the rules suggest for it.

    The offers depend on the product alone. In its order, their copies all but vanish from a compressed shuffle.
    """
    suggested = collect_list(_build_candidate("suggested", "share", "boost")).alias(
        "offers"
    )
    best_selling = find_hot_key_hashes_from_counts(
        popularity, ["product_id"], "baskets"
    )
    lists = rules.groupBy("product_id").agg(suggested)
    # A broadcast keeps the order of the purchases, and the merge join of a large lookup brings it about.
    if fits_broadcast(lists):
        rows = join_lookup(
            bought.sortWithinPartitions("product_id"), lists, ["product_id"]
        )
    else:
        rows = join_lookup(
            bought, lists.hint("merge"), ["product_id"], hot=best_selling
        )
    offers = array_append(
        coalesce("offers", array()), _build_candidate("product_id")
    ).alias("offers")
    return rows.select("customer_id", "times", "all_times", offers)


def _summarize_buyers(
    bought: DataFrame, popularity: DataFrame, places: int
) -> DataFrame:
    """Each customer's totals and ``open_ranks``: the first ``places`` on the short list that they have not bought."""
    length = SHORT_LIST_FACTOR * places
    short_list = popularity.filter(col("rank") <= length).select("product_id", "rank")
    unbought = array_except(
        sequence(lit(1), lit(length).cast("long")), collect_list("rank")
    )
    return (
        bought.join(broadcast(short_list), "product_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("distinct_products"),
            F.slice(unbought, 1, places).alias("open_ranks"),
        )
    )


def _build_popularity_candidates(
    buyers: DataFrame, popularity: DataFrame, places: int
) -> DataFrame:
    """Enough of the best sellers for each customer that ``places`` of them are unbought."""
    is_served = size("open_ranks") == places
    ranks = (
        buyers.filter(is_served)
        .withColumn("rank", explode("open_ranks"))
        .select("customer_id", "rank")
    )
    further = numbered_copies(
        buyers.filter(~is_served), col("distinct_products") + places, "rank"
    )
    best_selling = find_hot_key_hashes_from_counts(popularity, ["rank"], "baskets")
    further = join_lookup(
        further.select(ranks.columns), popularity, ["rank"], "inner", hot=best_selling
    )
    listed = ranks.join(
        broadcast(popularity.filter(col("rank") <= SHORT_LIST_FACTOR * places)), "rank"
    )
    return listed.unionByName(further).select(
        "customer_id", array(_build_candidate("product_id", "share")).alias("offers")
    )


def _select_top_unpurchased(
    offers: DataFrame, offer_count: int, buyers: DataFrame, places: int
) -> DataFrame:
    """Offers are summed and cut to the best in one shuffle, those of the busiest customers in several shares."""

    def best(rows: DataFrame, *keys: str) -> DataFrame:
        best_first = Window.partitionBy(*keys).orderBy(desc("score"), "product_id")
        return rows.withColumn("place", row_number().over(best_first)).filter(
            col("place") <= places
        )

    busiest = [
        row.hash
        for row in find_hot_key_hashes_from_counts(
            buyers, ["customer_id"], "distinct_products"
        ).collect()
    ]
    is_busy = key_hash(["customer_id"]).isin(busiest)
    parted = when(is_busy, transform("offers", lambda offer: array(offer))).otherwise(
        array("offers")
    )
    by_product = pmod(
        F.hash(col("offers")[0]["product_id"]),
        lit(shuffle_partitions(offers.sparkSession)),
    )
    salted = offers.withColumn("offers", explode(parted)).withColumn(
        "salt", when(is_busy, by_product).otherwise(0)
    )
    score = total(
        col("boost") * col("times") / col("all_times")
    ) + POPULARITY_WEIGHT * F.max("share")
    scored = (
        repartition_by_keys(salted, ["customer_id", "salt"], offer_count)
        .select("customer_id", "salt", "times", "all_times", inline("offers"))
        .groupBy("customer_id", "salt", "product_id")
        .agg(score.alias("score"), bool_or(col("share").isNull()).alias("is_bought"))
        .filter(~col("is_bought"))
    )
    finalists = best(scored, "customer_id", "salt")
    return best(finalists, "customer_id").select(
        "customer_id", "place", "product_id", "score"
    )


def recommend_products(
    receipts: DataFrame, cutoff: date, places: int = 10
) -> DataFrame:
    """For each customer, the ``places`` best products that they have not bought, or all if fewer."""
    known = receipts.filter((col("d") < cutoff) & col("customer_id").isNotNull())
    baskets, basket_total = materialize_with_count(
        extract_product_sets(known, "customer_id"), "baskets"
    )
    bought, purchase_total = materialize_with_count(
        _count_purchases(baskets, basket_total), "bought"
    )
    sales = bought.groupBy("product_id").agg(F.sum("times").alias("baskets"))
    popularity = with_rank(sales, desc("baskets"), "product_id").withColumn(
        "share", col("baskets") / basket_total
    )
    buyers = materialize(_summarize_buyers(bought, popularity, places), "buyers")
    rules = materialize(_mine_association_rules(baskets, popularity), "rules")

    popular = _build_popularity_candidates(buyers, popularity, places)
    offers = _build_rule_candidates(bought, rules, popularity).unionByName(
        popular, allowMissingColumns=True
    )
    return _select_top_unpurchased(
        offers, CANDIDATES_PER_PURCHASE * purchase_total, buyers, places
    )
