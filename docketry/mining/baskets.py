"""Market basket analysis of orders, to find candidates for repair kits and service packages."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.operators.joins import lookup_join, salted_join, top_n_per_key
from docketry.operators.sizing import shuffle_partitions
from docketry.sources.scratch import checkpoint_to_parquet

# Baskets with more items than this are salted to spread the self-join across tasks.
ITEMS_PER_TASK = 500


def frequent_operation_bundles(
    lines: DataFrame, min_orders: int = 8, min_share: float = 0.005
) -> DataFrame:
    """Find all sets of two or more operations that appear on at least `min_orders` and `min_share` of the orders.

    Infrequent codes are dropped before baskets are aggregated, so basket size is bounded by the number of frequent
    codes, even for an order with a third of all lines. FP-growth then finds the itemsets without enumerating subsets.
    """
    basket_items = _basket_items(lines, "op_code")
    num_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_orders, math.ceil(Fraction(str(min_share)) * num_baskets))

    frequent_items = checkpoint_to_parquet(
        basket_items.groupBy("item")
        .count()
        .filter(F.col("count") >= min_count)
        .select("item")
    )
    baskets = checkpoint_to_parquet(
        lookup_join(basket_items, frequent_items, ["item"])
        .groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
        .filter(F.array_size("items") > 1)
        .select("items")
    )
    # Subtract 0.5 so that rounding cannot exceed `min_count` when the support is converted back to a count.
    min_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    fp_growth = FPGrowth(
        itemsCol="items",
        minSupport=min_support,
        numPartitions=shuffle_partitions(lines.sparkSession),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.filter(
        (F.array_size("items") > 1) & (itemsets.freq >= min_count)
    ).select(
        F.array_join(F.sort_array("items"), "+").alias("bundle"),
        F.array_size("items").alias("bundle_size"),
        itemsets.freq.alias("num_ros"),
        F.try_divide("freq", F.lit(num_baskets)).alias("support"),
    )


def parts_used_together(parts: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return the pairs of part numbers that co-occur on at least `min_orders` orders, with the lift of each pair."""
    basket_items = _basket_items(parts, "part_number")
    num_baskets = basket_items.select("basket").distinct().count()
    pairs = frequent_pairs(basket_items, min_orders).toDF(
        "part_a", "part_b", "num_ros", "ros_a", "ros_b"
    )
    lift = (
        pairs.num_ros.cast("double")
        * num_baskets
        / (pairs.ros_a.cast("double") * pairs.ros_b)
    )
    return pairs.withColumn("lift", lift)


def frequent_pairs(basket_items: DataFrame, min_shared: int) -> DataFrame:
    """Find item pairs `a` < `b` in at least `min_shared` baskets, with counts `shared`, `count_a` and `count_b`.

    `basket_items` has one row per `basket` and `item`. The result is exact, but prefix filtering (Chaudhuri, Ganti
    and Kaushik, ICDE 2006) avoids generating every pair in each basket. An item's `min_shared - 1` largest baskets
    form its suffix and the rest its prefix; a frequent pair must co-occur in a basket that is in both prefixes.
    Self-joining the prefixes generates the candidates, and suffix baskets are only probed by lookup. A very large
    basket therefore generates pairs only for items that also appear in `min_shared - 1` even larger baskets.
    """
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2; otherwise every pair of a basket is frequent"
        )
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    with_sizes = checkpoint_to_parquet(
        lookup_join(basket_items, basket_sizes, ["basket"])
    )
    sort_key = F.struct("size", "basket")

    suffixes = top_n_per_key(
        with_sizes, ["item"], [sort_key.desc()], min_shared - 1, "place"
    )
    frequent_items = checkpoint_to_parquet(
        basket_items.groupBy("item")
        .count()
        .filter(F.col("count") >= min_shared)
        .join(
            suffixes.groupBy("item").agg(
                F.sort_array(F.collect_list(sort_key)).alias("aside")
            ),
            "item",
        )
    )

    def alias_items(side: str) -> DataFrame:
        return frequent_items.toDF(side, f"count_{side}", f"aside_{side}")

    prefixes = (
        lookup_join(with_sizes, frequent_items, ["item"])
        .filter(sort_key < F.col("aside")[0])
        .select("basket", "item")
    )
    cooccurrences = salted_join(
        prefixes.toDF("basket", "a"),
        prefixes.toDF("basket", "b"),
        ["basket"],
        rows_per_task=ITEMS_PER_TASK,
    )
    pairs = checkpoint_to_parquet(
        cooccurrences.filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("met"))
    )
    candidates = lookup_join(
        lookup_join(pairs, alias_items("a"), ["a"]),
        alias_items("b"),
        ["b"],
        origin=pairs,
    )

    # Every shared basket not yet counted is in whichever of the two suffixes starts first in sort order.
    def choose_by_earlier_suffix(if_a: str, if_b: str) -> Column:
        return F.when(
            F.col("aside_a")[0] <= F.col("aside_b")[0], F.col(if_a)
        ).otherwise(F.col(if_b))

    pair_columns = ["a", "b", "met", "count_a", "count_b"]
    probes = candidates.select(
        *pair_columns,
        choose_by_earlier_suffix("b", "a").alias("item"),
        F.explode(choose_by_earlier_suffix("aside_a", "aside_b")["basket"]).alias(
            "basket"
        ),
    )
    return (
        lookup_join(
            probes,
            basket_items.withColumn("found", F.lit(True)),
            ["basket", "item"],
            "left",
        )
        .groupBy(*pair_columns)
        .agg((F.col("met") + F.count("found")).alias("shared"))
        .filter(F.col("shared") >= min_shared)
        .select("a", "b", "shared", "count_a", "count_b")
    )


def _basket_items(df: DataFrame, item_column: str) -> DataFrame:
    """Return each order's distinct, non-empty values of `item_column` as (`basket`, `item`) rows."""
    return checkpoint_to_parquet(
        df.filter(F.col(item_column) != "")
        .select("ro_number", item_column)
        .distinct()
        .toDF("basket", "item")
    )
