"""Walking up parent links, to any depth, in forests that may be broken by missing nodes or cycles.

Both walks double their stride at each pass, so the number of passes is logarithmic in the depth.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.primitives.joins import salted_join
from fleetgauge.primitives.ordering import with_previous_id
from fleetgauge.session import checkpoint, checkpoint_iteration

# Nodes whose ids differ only in this many low bits are climbed together in one row, so a row holds at most 256.
BLOCK_BITS = 8

# A forest of at most this many nodes is digested in one row.
MAX_COLLECTED_NODES = 1 << BLOCK_BITS


def _concat_paths(path: Column, rest: Column) -> Column:
    """A path followed by `rest`, the path from its top node onwards."""
    return F.struct(
        rest["top"].alias("top"),
        (path["depth"] + rest["depth"]).alias("depth"),
        (path["weight"] + rest["weight"]).alias("weight"),
    )


def _resolve_paths_within_blocks(
    nodes: DataFrame, keys: Sequence[str], block_bits: int
) -> DataFrame:
    """Give each node the `path` to its highest ancestor in its own block, and the node at which to go on (`exit`).

    That is the ancestor's parent if it belongs to another block. On or under a cycle it is the node itself, so that
    the node, and any that reach it from other blocks, never finish.
    """
    members = F.col("members")
    ids = F.col("ids")
    paths = F.col("paths")

    def first_step(member: Column, position: Column) -> Column:
        parent = (F.array_position(ids, member["parent"]) - 1).cast("int")
        to_parent = F.struct(
            parent.alias("top"),
            F.lit(1).alias("depth"),
            members[parent]["weight"].alias("weight"),
        )
        stay = F.struct(
            position.alias("top"), F.lit(0).alias("depth"), F.lit(0).alias("weight")
        )
        return (
            F.when(parent >= 0, to_parent)
            .otherwise(stay)
            .cast("struct<top:int,depth:bigint,weight:bigint>")
        )

    def double(known: Column, _: Column) -> Column:
        return F.transform(known, lambda path: _concat_paths(path, known[path["top"]]))

    def describe(path: Column, position: Column) -> Column:
        top = members[path["top"]]
        in_cycle = paths[path["top"]]["depth"] > 0
        leaves_block = F.shiftright(top["parent"], block_bits) != F.shiftright(
            top["node"], block_bits
        )
        return F.struct(
            ids[position].alias("node"),
            members[position]["weight"].alias("weight"),
            (~F.array_contains(F.col("parents"), ids[position])).alias("is_leaf"),
            path.withField("top", top["node"]).alias("path"),
            F.when(in_cycle, ids[position])
            .when(leaves_block, top["parent"])
            .alias("exit"),
        )

    doublings = F.sequence(F.lit(0), F.floor(F.log2(F.size(members))).cast("int"))
    return (
        nodes.groupBy(*keys, F.shiftright("node", block_bits))
        .agg(F.collect_set(F.struct("node", "parent", "weight")).alias("members"))
        .withColumns(
            {"ids": members["node"], "parents": F.array_compact(members["parent"])}
        )
        .withColumn(
            "paths", F.aggregate(doublings, F.transform(members, first_step), double)
        )
        .select(*keys, F.inline(F.transform(paths, describe)))
    )


def _resolve_paths_across_blocks(climbed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Follow `exit` links by joins until every node is at its root (`exit` is null) or known to be under a cycle."""
    unfinished = F.col("exit").isNotNull()
    entered_from_outside = (
        climbed.where(unfinished).select(*keys, F.col("exit").alias("node")).distinct()
    )
    climbed = checkpoint(
        climbed.join(
            entered_from_outside.withColumn("is_entered", F.lit(True)),
            [*keys, "node"],
            "left",
        )
        .withColumn("is_leaf", F.col("is_leaf") & F.col("is_entered").isNull())
        .drop("is_entered")
    )
    remaining = climbed.where(unfinished).count()
    while remaining:
        entered = F.struct(
            F.col("path.top"),
            (F.col("path.depth") + 1).alias("depth"),
            (F.col("path.weight") + F.col("weight")).alias("weight"),
        )
        targets = climbed.select(
            *keys,
            F.col("node").alias("exit"),
            entered.alias("rest"),
            F.col("exit").alias("next")
        )
        longer = F.when(F.col("rest").isNull(), F.col("path")).otherwise(
            _concat_paths(F.col("path"), F.col("rest"))
        )
        advanced = (
            climbed.where(unfinished)
            .join(targets, [*keys, "exit"], "left")
            .select(
                *keys,
                "node",
                "weight",
                "is_leaf",
                longer.alias("path"),
                F.col("next").alias("exit")
            )
        )
        climbed = checkpoint_iteration(climbed.where(~unfinished).unionByName(advanced))
        before = remaining
        remaining = climbed.where(unfinished).count()
        # The highest unfinished node under a root always finishes, so without progress only cycles are left.
        if remaining == before:
            break
    return climbed.where(~unfinished)


def find_roots(
    nodes: DataFrame, keys: Sequence[str], block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Find each node's `root` and `depth`, the summed weight of its ancestors (`weight_above`) and `is_leaf`.

    `nodes` has `keys`, which name a forest, and the integers `node`, `parent` and `weight`; rows may repeat. A node
    whose parent is null or absent is a root. Nodes on or under a cycle give no row.

    Small forests are finished by array expressions after a single shuffle. Only forests with a link between blocks
    go on to the join passes, so no forest has to fit in one task.
    """
    climbed = checkpoint(_resolve_paths_within_blocks(nodes, keys, block_bits))
    spanning = climbed.where(F.col("exit").isNotNull()).select(*keys).distinct()
    if not spanning.isEmpty():
        finished = _resolve_paths_across_blocks(
            salted_join(climbed, spanning, keys, "left_semi"), keys
        )
        climbed = salted_join(climbed, spanning, keys, "left_anti").unionByName(
            finished
        )
    placed = climbed.select(*keys, "node", "path.*", "is_leaf")
    return placed.withColumnsRenamed({"top": "root", "weight": "weight_above"})


def propagate_to_ancestors(
    labels: DataFrame, links: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Copy each row of `labels` from its `node` to every ancestor of that node, once, even around a cycle.

    `links` has `keys`, `node` and `parent`, with at most one parent per node.
    """
    node_key = [*keys, "node"]
    labels = labels.distinct()
    links = checkpoint(links)
    size = None
    while not links.isEmpty():
        lifted = (
            labels.join(links, node_key)
            .withColumn("node", F.col("parent"))
            .drop("parent")
        )
        labels = checkpoint_iteration(labels.unionByName(lifted).distinct())
        before, size = size, labels.count()
        if size == before:
            break
        onward = links.select(
            *keys, F.col("node").alias("parent"), F.col("parent").alias("further")
        )
        links = checkpoint_iteration(
            links.join(onward, [*keys, "parent"]).select(
                *node_key, F.col("further").alias("parent")
            )
        )
    return labels


def _build_euler_tour(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A walk around each tree. Step 2n enters node n and step 2n + 1 leaves it, and `parent` is the step before."""

    def entering(node: str) -> Column:
        return F.shiftleft(node, 1)

    children = nodes.groupBy(*keys, F.col("parent").alias("node")).agg(
        F.max("node").alias("last_child")
    )
    linked = with_previous_id(nodes, [*keys, "parent"], "node", "elder").join(
        children, [*keys, "node"], "left"
    )
    enter = (
        entering("node"),
        F.coalesce(entering("elder") + 1, entering("parent")),
        F.concat(F.lit("("), "label"),
    )
    leave = (
        entering("node") + 1,
        F.coalesce(entering("last_child") + 1, entering("node")),
        F.lit(")"),
    )
    return linked.select(
        *keys, F.stack(F.lit(2), *enter, *leave).alias("node", "parent", "text")
    )


def _hash_trees_by_euler_tour(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Digest trees without gathering them, however wide or deep they are.

    Walking around a tree spells it out like nested brackets. Each step knows the one before it, so climbing numbers
    the steps, and their hashes can then be combined in any order.
    """
    steps = checkpoint(_build_euler_tour(nodes, keys))
    places = find_roots(steps.withColumn("weight", F.lit(0)), keys).select(
        *keys, "node", "depth"
    )
    numbered = steps.join(
        places.withColumnRenamed("depth", "place"), [*keys, "node"], "left"
    )
    hashed = numbered.withColumn(
        "hash", F.sha2(F.concat(F.col("place").cast("string"), "text"), 256)
    )
    parts = [
        F.bit_xor(F.conv(F.substring("hash", first, 15), 16, 10).cast("long"))
        for first in range(1, 60, 15)
    ]
    is_one_walk = (F.count("hash") == F.count("*")) & (
        F.max("place") == F.count("*") - 1
    )
    has_one_root = F.min_by("node", "place") + 1 == F.max_by("node", "place")
    digest = F.when(is_one_walk & has_one_root, F.concat_ws("-", *map(F.hex, parts)))
    return hashed.groupBy(*keys).agg(digest.alias("digest")).dropna()


def _hash_small_trees(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Digest small trees in a row each. The depths and labels of nodes, sorted by their paths, spell their tree out."""
    members = F.col("members")
    ids = F.col("ids")
    paths = F.col("paths")

    def first_step(member: Column, position: Column) -> Column:
        parent = (F.array_position(ids, member["parent"]) - 1).cast("int")
        return F.array_remove(F.array(parent, position), -1)

    def double(known: Column, _: Column) -> Column:
        return F.transform(
            known, lambda path: F.concat(known[path[0]], F.slice(path, 2, F.size(path)))
        )

    def spell(line: Column) -> Column:
        return F.concat_ws(
            ":", F.size(line["paths"]), F.octet_length(line["labels"]), line["labels"]
        )

    doublings = F.sequence(F.lit(0), F.floor(F.log2(F.size(members))).cast("int"))
    is_whole = (
        F.size(F.array_distinct(F.array_compact(ids))) == F.size(ids)
    ) & ~F.exists("labels", F.isnull)
    has_root = F.exists(paths, lambda path: F.size(path) == 1)
    is_one_tree = has_root & F.forall(paths, lambda path: path[0] == paths[0][0])
    spelled = F.array_join(
        F.transform(F.sort_array(F.arrays_zip("paths", "labels")), spell), ""
    )
    return (
        nodes.groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("node", "parent", "label"))).alias(
                "members"
            )
        )
        .withColumns({"ids": members["node"], "labels": members["label"]})
        # Unlike a plain column, a generated one is not computed again by each condition on it.
        .withColumn(
            "paths",
            F.explode(
                F.array(
                    F.aggregate(doublings, F.transform(members, first_step), double)
                )
            ),
        )
        .where(is_whole & is_one_tree)
        .select(*keys, F.sha2(spelled, 256).alias("digest"))
    )


def compute_tree_digests(
    nodes: DataFrame, keys: Sequence[str], max_gathered: int = MAX_COLLECTED_NODES
) -> DataFrame:
    """A `digest` of the shape and labels of each forest that is exactly one tree and has no null label.

    `nodes` has `keys`, a unique `node` within ±2^62, its `parent` and a `label`. A root names an absent parent. Ids
    matter only in that they order siblings. Small and large trees are digested in different ways, both to at least
    240 bits. Equal trees have equally many nodes, so they go the same way.
    """
    nodes = checkpoint(nodes.dropna(subset=[*keys, "parent"]))
    large = checkpoint_iteration(
        nodes.groupBy(*keys).count().where(F.col("count") > max_gathered).select(*keys)
    )
    if large.isEmpty():
        return _hash_small_trees(nodes, keys)
    gathered = _hash_small_trees(salted_join(nodes, large, keys, "left_anti"), keys)
    return gathered.unionByName(
        _hash_trees_by_euler_tour(salted_join(nodes, large, keys, "left_semi"), keys)
    )
