"""Merkle manifest for a dataset: a root digest over all rows and an inclusion proof for each row.

The rows of each shard are the leaves of a tree, and the shards' subroots are the leaves of a top-level tree. At
each level, `lag` and `lead` at fixed offsets fetch a node's neighbors, its child index and sibling group size
determine which of them are siblings, and the parent digest is computed in the first child's row.

No window spans a whole tree. Nodes are numbered with a range-partitioned sort and split into tiles, which are
subtrees of about a thousand nodes. All levels of a tile share one shuffle, and the tile roots are tiled
recursively. A billion rows therefore need three tiers regardless of shard skew, and only the first tier is large.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.numbers import floor_div
from millrace.llm.columns import unique_column_name, with_struct_fields
from millrace.session import materialize_as_table

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class Layout:
    """Merkle tree layout. A leaf hashes a row's `fields`, and each `shard` value has a tree sorted by `key`.

    A parent has up to `fanout` children. `tile_nodes` only affects how the work is partitioned.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    shard: str = "lang"
    fanout: int = 2
    tile_nodes: int = 1024

    def __post_init__(self):
        if min(self.fanout, self.tile_nodes) < 2:
            raise ValueError("a parent and a tile must hold at least two nodes")

    def levels_above(self, n_nodes: int) -> int:
        """Return the number of levels needed to reduce `n_nodes` to a single root."""
        return 0 if n_nodes <= 1 else 1 + self.levels_above(-(-n_nodes // self.fanout))


def build_manifest(df: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """Return each row's key, shard, `leaf` digest, shard `subroot`, dataset `root` and inclusion `proof`.

    All digests are lowercase hex SHA-256. A parent is the hash of its children's concatenated hex digests, even if
    it has only one child. The last remaining node is the root, so a single leaf is its own root. A proof has one
    step per level, holding the concatenated digests of the `left` and `right` siblings.

    Null keys and the null shard sort first, and strings sort by their bytes. Ties on the key are broken by leaf
    digest, and each duplicate row gets its own leaf. Other columns are ignored. Empty input gives an empty manifest.
    """
    # Wrap the shard in a struct to make it a null-safe join key.
    tree = F.struct(F.col(layout.shard).alias("shard")).alias("tree")
    leaves = df.select(
        tree, F.col(layout.key).alias("key"), leaf_digest(layout.fields).alias("node")
    )

    def attach_root(root_node: DataFrame) -> DataFrame:
        return root_node.withColumns({"root": F.col("node"), "proof": F.array()})

    def build_subroot_proofs(shard_roots: DataFrame) -> DataFrame:
        subroots = _build_proofs(
            shard_roots.select(
                F.lit(0).alias("tree"), shard_roots.tree.alias("key"), "node"
            ),
            layout,
            attach_root,
        )
        projected = subroots.select(
            "key", F.lit(0).cast("long"), "node", "root", "proof"
        )
        return projected.toDF("tree", "position", "subroot", "root", "proof")

    leaf_cols = (
        F.col("key").alias(layout.key),
        F.col("tree.shard").alias(layout.shard),
        F.col("node").alias("leaf"),
    )
    return _build_proofs(leaves, layout, build_subroot_proofs).select(
        *leaf_cols, "subroot", "root", "proof"
    )


def verify_against_manifest(
    replica: DataFrame, manifest: DataFrame, layout: Layout = Layout()
) -> DataFrame:
    """Return `manifest` with `folded_root`, recomputed from each proof and its row in `replica`, and `verified`.

    A row is verified if `folded_root` equals `root`. If the key is missing from the replica, `folded_root` is null.
    If the key has several rows, the unchanged one is used, falling back to the one with the lowest leaf digest.
    Added rows and changed duplicate counts can only be detected from the root of the replica's own manifest.
    """
    key = F.struct(F.col(layout.key).alias("key")).alias("key")
    replica_leaves = materialize_as_table(
        replica.select(key, leaf_digest(layout.fields).alias("leaf")).distinct()
    )
    unmatched_leaves = (
        manifest.select(key, "leaf")
        .distinct()
        .join(replica_leaves.hint("shuffle_hash"), ["key", "leaf"], "left_anti")
    )
    fallback_leaves = replica_leaves.groupBy("key").agg(F.min("leaf").alias("instead"))
    change_col_name = unique_column_name(manifest, "_change")
    changes = unmatched_leaves.join(
        fallback_leaves.hint("shuffle_hash"), "key", "left"
    ).select(F.struct("*").alias(change_col_name))
    change = F.col(change_col_name)
    join_condition = F.col(layout.key).eqNullSafe(change.key.key) & (
        F.col("leaf") == change.leaf
    )
    joined = manifest.join(
        materialize_as_table(changes).hint("shuffle_hash"), join_condition, "left"
    )
    folded_root = fold(
        F.when(change.isNull(), F.col("leaf")).otherwise(change.instead), F.col("proof")
    )
    audited = with_struct_fields(
        joined, F.struct(folded_root.alias("folded_root"))
    ).drop(change_col_name)
    return audited.withColumn(
        "verified", F.col("folded_root").eqNullSafe(F.col("root"))
    )


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash the fields as strings, encoding each as `<byte length>:<value>`, or as `-` if null."""
    string_cols = (F.col(name).cast("string") for name in fields)
    return _sha256_concat(
        *(
            F.coalesce(F.concat(F.octet_length(col), F.lit(":"), col), F.lit("-"))
            for col in string_cols
        )
    )


def fold(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof, without needing the rest of the dataset."""
    return F.aggregate(
        proof, leaf, lambda node, step: _sha256_concat(step.left, node, step.right)
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, ordered bottom-up and left to right."""
    return _sha256_concat(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step.left, step.right)), ""
        )
    )


def _sha256_concat(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _build_proofs(
    leaves: DataFrame, layout: Layout, finalize_roots: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add a `proof` to each leaf (`tree`, `key`, `node`), plus the root columns `finalize_roots` adds for its tree."""
    positioned_leaves, max_width = _with_leaf_positions(leaves)
    return _build_proofs_recursively(
        positioned_leaves,
        max(layout.levels_above(max_width), 1),
        layout,
        finalize_roots,
    )


def _with_leaf_positions(leaves: DataFrame) -> tuple[DataFrame, int]:
    """Return the leaves with their zero-based `position` and their tree's `width`, along with the maximum width.

    A unique tiebreaker lets the sort spread even identical rows across partitions. A tree's rows in each partition
    are then offset by its rows in earlier partitions, so the window sees at most one row per partition.
    """
    leaves_with_id = materialize_as_table(
        leaves.withColumn("serial", F.monotonically_increasing_id())
    )
    location_cols = {
        "part": F.spark_partition_id(),
        "row": F.monotonically_increasing_id() % _ROWS_PER_PARTITION,
    }
    sorted_leaves = materialize_as_table(
        leaves_with_id.orderBy("tree", "key", "node", "serial")
        .drop("serial")
        .withColumns(location_cols)
    )
    tree_window = Window.partitionBy("tree")
    partition_stats = sorted_leaves.groupBy("tree", "part").agg(
        F.count("*").alias("n"), F.max("row").alias("last")
    )
    offset = F.sum("n").over(tree_window.orderBy("part")) - 1 - F.col("last")
    offsets = materialize_as_table(
        partition_stats.withColumns(
            {"shift": offset, "width": F.sum("n").over(tree_window)}
        )
    )
    positioned_leaves = sorted_leaves.join(offsets, ["tree", "part"]).withColumn(
        "position", F.col("row") + F.col("shift")
    )
    return (
        positioned_leaves.select(*leaves.columns, "position", "width"),
        offsets.agg(F.max("width")).first()[0] or 0,
    )


def _build_proofs_recursively(
    nodes: DataFrame,
    levels: int,
    layout: Layout,
    finalize_roots: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build proofs within each tile, recurse on the tile roots, and concatenate the two parts of each proof."""
    if not levels:
        return finalize_roots(nodes)
    height = min(levels, layout.levels_above(layout.tile_nodes))
    tile_size = layout.fanout**height
    tile_proofs = _build_tile_proofs(
        nodes.withColumn("tile", floor_div(F.col("position"), tile_size)),
        height,
        layout.fanout,
    )
    tile_roots = tile_proofs.filter(F.col("position") % tile_size == 0).select(
        "tree", "tile", _level_node_count(tile_size), "top"
    )
    upper_proofs = _build_proofs_recursively(
        materialize_as_table(tile_roots.toDF("tree", "position", "width", "node")),
        levels - height,
        layout,
        finalize_roots,
    )
    upper_proofs = upper_proofs.drop("width", "node").withColumnsRenamed(
        {"position": "tile", "proof": "upper_steps"}
    )
    joined = tile_proofs.join(upper_proofs.hint("shuffle_hash"), ["tree", "tile"])
    return joined.withColumn("proof", F.concat("steps", "upper_steps")).drop(
        "tile", "top", "steps", "upper_steps"
    )


def _build_tile_proofs(nodes: DataFrame, height: int, fanout: int) -> DataFrame:
    """Add each node's proof `steps` for the next `height` levels, with the tile root as `top` in the tile's first row.

    A parent is stored in its first child's row, so the nodes of a level are a fixed `stride` of rows apart. The
    rows in between are their descendants, which inherit the step through a final forward fill.
    """
    tile_window = Window.partitionBy("tree", "tile").orderBy("position")
    df = nodes.withColumn("top", F.col("node"))
    digest = F.col("top")
    step_names = [f"step{n}" for n in range(height)]
    for level, name in enumerate(step_names):
        stride = fanout**level
        node_index = floor_div(F.col("position"), stride)
        n_nodes = _level_node_count(stride)
        child_index = node_index % fanout
        group_size = F.least(F.lit(fanout), n_nodes - (node_index - child_index))
        left = (
            F.when(child_index >= n, F.lag(digest, n * stride).over(tile_window))
            for n in reversed(range(1, fanout))
        )
        right = (
            F.when(
                child_index + n < group_size,
                F.lead(digest, n * stride).over(tile_window),
            )
            for n in range(1, fanout)
        )
        siblings = F.struct(
            F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right")
        )
        has_parent = (F.col("position") % stride == 0) & (n_nodes > 1)
        step = F.col(name)
        df = df.withColumn(name, F.when(has_parent, siblings))
        df = df.withColumn(
            "top",
            F.when(
                step.isNotNull() & (child_index == 0),
                _sha256_concat(digest, step.right),
            ).otherwise(digest),
        )
    fill_window = tile_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled_steps = (
        F.last(name, ignorenulls=True).over(fill_window) for name in step_names
    )
    return df.withColumn("steps", F.array_compact(F.array(*filled_steps))).drop(
        *step_names
    )


def _level_node_count(stride: int) -> Column:
    """Return the node count of the level where each node covers `stride` rows."""
    return floor_div(F.col("width") + (stride - 1), stride)
