"""Co-occurrence counts and connected components."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.primitives.joins import (
    LIGHT_SALT_WAYS,
    repartition_for_fan_out,
    salted_join,
    union_by_name,
)
from fleetgauge.primitives.ordering import get_top_k_per_group
from fleetgauge.session import checkpoint, checkpoint_iteration

# Baskets with more items than this are hashed into tiles of about this size.
TILE_SIZE = 128


def _find_large_baskets(
    basket_items: DataFrame, basket_key: Sequence[str], tile_size: int
) -> DataFrame:
    """Return the baskets that need more than one tile, with their tile count (`n_tiles`)."""
    return (
        basket_items.groupBy(*basket_key)
        .agg(F.ceil(F.count("*") / tile_size).alias("n_tiles"))
        .where(F.col("n_tiles") > 1)
    )


def count_cooccurrences(
    basket_items: DataFrame,
    keys: Sequence[str],
    basket_col: str,
    item_col: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Count the baskets (`n_both`) that contain each item pair `low` < `high`. `basket_items` must be distinct.

    Avoids a self-join by collecting baskets into sorted arrays. Identical arrays are deduplicated and weighted by
    their count, so a repeated basket is exploded only once. Large baskets are split into tiles with one row per
    tile pair, so row and task sizes do not grow with basket size.
    """
    basket_key = [*keys, basket_col]
    tiles = (
        salted_join(
            basket_items,
            _find_large_baskets(basket_items, basket_key, tile_size),
            basket_key,
            "left",
        )
        .fillna({"n_tiles": 1})
        .groupBy(
            *basket_key,
            "n_tiles",
            F.pmod(F.xxhash64(item_col), F.col("n_tiles")).alias("tile")
        )
        .agg(F.sort_array(F.collect_list(item_col)).alias("items"))
    )
    tile, partner = F.col("tile"), F.col("partner")
    tile_pairs = (
        tiles.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
        )
        .groupBy(
            *basket_key,
            F.least(tile, partner),
            F.greatest(tile, partner),
            (tile == partner).alias("same_tile")
        )
        .agg(
            F.min("items").alias("ours"),
            F.max("items").alias("theirs"),
            F.count("*").alias("n_filled"),
        )
        .where(F.col("same_tile") | (F.col("n_filled") == 2))
        .groupBy(*keys, "same_tile", "ours", "theirs")
        .agg(F.count("*").alias("weight"))
    )
    return (
        repartition_for_fan_out(tile_pairs)
        .withColumn("one", F.explode("ours"))
        .withColumn("other", F.explode("theirs"))
        .where(~F.col("same_tile") | (F.col("one") < F.col("other")))
        .groupBy(
            *keys,
            F.least("one", "other").alias("low"),
            F.greatest("one", "other").alias("high")
        )
        .agg(F.sum("weight").alias("n_both"))
    )


def find_frequent_pairs(
    basket_items: DataFrame,
    keys: Sequence[str],
    basket_col: str,
    item_col: str,
    min_support: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return exactly the rows of `count_cooccurrences` with `n_both` >= `min_support`, using prefix filtering.

    A frequent pair must share a basket that is not among the `min_support` - 1 largest of either item. Those largest
    baskets are therefore never exploded; they are only checked for candidate pairs generated from the other baskets.
    """
    basket_key = [*keys, basket_col]
    membership_key = [*keys, basket_col, item_col]
    pair_key = [*keys, "low", "high"]
    large_basket_items = salted_join(
        basket_items,
        _find_large_baskets(basket_items, basket_key, tile_size),
        basket_key,
    )
    largest = get_top_k_per_group(
        large_basket_items,
        [*keys, item_col],
        [F.desc("n_tiles"), F.asc(basket_col)],
        min_support - 1,
    )
    held_out = checkpoint(largest.select(*membership_key))
    if held_out.isEmpty():
        return count_cooccurrences(
            basket_items, keys, basket_col, item_col, tile_size
        ).where(F.col("n_both") >= min_support)

    prefix_items = basket_items.join(held_out, membership_key, "left_anti")
    candidates = checkpoint(
        count_cooccurrences(prefix_items, keys, basket_col, item_col, tile_size)
    )
    held_out_matches = union_by_name(
        salted_join(
            candidates, held_out.withColumnRenamed(item_col, side), [*keys, side]
        )
        .join(
            basket_items.withColumnRenamed(item_col, other_side),
            [*basket_key, other_side],
            "left_semi",
        )
        .select(*pair_key, basket_col, F.lit(1).alias("n_both"))
        for side, other_side in (("low", "high"), ("high", "low"))
    )
    totals = (
        union_by_name([candidates, held_out_matches.distinct()])
        .groupBy(*pair_key)
        .agg(F.sum("n_both").alias("n_both"))
    )
    return totals.where(F.col("n_both") >= min_support)


def symmetrize_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expand each undirected edge (`low`, `high`) into two directed edges (`node`, `neighbour`)."""
    directions = [("low", "high"), ("high", "low")]
    directed = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in directions
    ]
    return edges.select(*keys, F.inline(F.array(*directed)))


def _large_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to its neighbourhood's minimum. Salting handles high-degree nodes."""
    min_neighbours = (
        edges.groupBy(*keys, "high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    joined = salted_join(edges, min_neighbours, [*keys, "low"], "left", LIGHT_SALT_WAYS)
    return joined.select(*keys, F.coalesce("least", "low").alias("low"), "high")


def _small_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy(*keys, "high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = salted_join(edges, min_neighbours, [*keys, "high"], ways=LIGHT_SALT_WAYS)
    return joined.select(
        *keys, F.col("least").alias("low"), new_high.alias("high")
    ).distinct()


def _is_star_forest(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        symmetrize_edges(edges, keys)
        .groupBy(*keys, "node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
        .where((F.col("least") < F.col("node")) & (F.col("degree") > 1))
        .isEmpty()
    )


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map each `node` to the minimum node of its `component`; the minimum node itself has no output row.

    `edges` holds distinct pairs `low` < `high`. This is the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): long chains converge in few iterations, the edge count never
    grows, and the neighbours of a high-degree node are aggregated to a minimum instead of being collected.
    """
    edges = edges.select(*keys, "low", "high")
    while not _is_star_forest(edges, keys):
        edges = checkpoint_iteration(_small_star(_large_star(edges, keys), keys))
    return edges.select(
        *keys, F.col("high").alias("node"), F.col("low").alias("component")
    )
