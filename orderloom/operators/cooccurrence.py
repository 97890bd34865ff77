"""Exact item co-occurrence counts for baskets of any size.

Two optimizations prevent a large basket from causing quadratic work in a single task:

* Pruning: an item in too few large baskets cannot reach the minimum support from those alone. It is excluded
  from their pair generation, and its counts are added back afterwards for the pairs found in small baskets.
* Tiling: the remaining items of a large basket are split into tiles, and each tile pair is a separate unit of work.

Pairs are aggregated map-side, so only one partial count per pair and task is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import alias_columns, named_struct
from orderloom.functions.money import coalesce_zero
from orderloom.operators.joins import skew_join
from orderloom.sources.scratch import materialize

_PAIR_COLUMNS = ["item_a", "item_b"]


def _count_pairs_tiled(basket_items: DataFrame) -> DataFrame:
    """Count co-occurring item pairs, splitting each ``basket`` into ``tiles`` parts by item hash."""
    own_tile = F.col("own_tile")
    other_tile = F.col("other_tile")
    item = F.col("item")
    tile_pairs = (
        basket_items.withColumn("own_tile", F.pmod(F.xxhash64("item"), F.col("tiles")))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .groupBy(
            "basket",
            *alias_columns(
                lower=F.least(own_tile, other_tile),
                upper=F.greatest(own_tile, other_tile),
            ),
        )
        .agg(
            F.collect_list(F.when(own_tile <= other_tile, item)).alias("lower_items"),
            F.collect_list(F.when(own_tile >= other_tile, item)).alias("upper_items"),
        )
    )
    return (
        tile_pairs.withColumn("one", F.explode("lower_items"))
        .withColumn("another", F.explode("upper_items"))
        .filter((F.col("lower") < F.col("upper")) | (F.col("one") < F.col("another")))
        .groupBy(
            *alias_columns(
                item_a=F.least("one", "another"), item_b=F.greatest("one", "another")
            )
        )
        .agg(F.count("*").alias("baskets"))
    )


def _add_pruned_counts(
    pairs: DataFrame, pruned_items: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Add to each pair's count the large baskets that contain both items but had at least one of them pruned."""
    directed_pairs = F.array(
        named_struct(item="item_a", partner="item_b"),
        named_struct(item="item_b", partner="item_a"),
    )
    candidates = skew_join(
        pairs.select(*_PAIR_COLUMNS, F.inline(directed_pairs)),
        pruned_items,
        "item",
        "inner",
    )
    partners = large_baskets.select("basket", F.col("item").alias("partner"))
    pruned_counts = (
        skew_join(candidates, partners, ["basket", "partner"], "left_semi")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count_distinct("basket").alias("missed"))
    )
    return pairs.join(pruned_counts, _PAIR_COLUMNS, "left").select(
        *_PAIR_COLUMNS,
        *alias_columns(baskets=F.col("baskets") + coalesce_zero("missed")),
    )


def _count_pairs(basket_items: DataFrame, at_least: int, tile_size: int) -> DataFrame:
    """Return exact counts for a superset of the pairs that occur in ``at_least`` or more baskets."""
    tile_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    large_baskets = materialize(
        skew_join(basket_items, tile_counts.filter("tiles > 1"), "basket", "inner"),
        "large-baskets",
    )
    untiled = basket_items.withColumn("tiles", F.lit(1))
    if large_baskets.isEmpty():
        return _count_pairs_tiled(untiled)

    small_baskets = skew_join(
        untiled, large_baskets.select("basket").distinct(), "basket", "left_anti"
    )
    frequent_items = (
        large_baskets.groupBy("item").count().filter(F.col("count") >= at_least)
    )
    retained_items = small_baskets.unionByName(
        skew_join(large_baskets, frequent_items, "item", "left_semi")
    )
    pruned_items = skew_join(large_baskets, frequent_items, "item", "left_anti")
    return _add_pruned_counts(
        materialize(_count_pairs_tiled(retained_items), "pairs"),
        pruned_items,
        large_baskets,
    )


def find_frequent_pairs(
    basket_items: DataFrame, at_least: int, tile_size: int = 256
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` whose co-occurrence count, ``baskets``, is ``at_least`` or more.

    ``basket_items`` is a materialized table of distinct, non-null ``basket`` and ``item`` values. ``baskets_a``
    and ``baskets_b`` count the baskets containing each item. A basket is large if it has more than ``tile_size``
    items; the result does not depend on that threshold.
    """
    pairs = _count_pairs(basket_items, at_least, tile_size).filter(
        F.col("baskets") >= at_least
    )
    item_counts = basket_items.groupBy("item").count()
    pairs = skew_join(pairs, item_counts.toDF("item_b", "baskets_b"), "item_b", "inner")
    return skew_join(pairs, item_counts.toDF("item_a", "baskets_a"), "item_a", "inner")
