"""Weighted mixing of data sources using hierarchical token budgets.

The weights form a tree (for example domain, language, source), and each document belongs to one leaf. A leaf's
documents are repeated over epochs, each in its own seeded order, and the leaf contributes a prefix of that stream.
Full epochs need no sorting, and the final partial epoch reduces to a hash threshold. The texts are therefore never
shuffled, and only one row per leaf of the configured tree is collected to the driver.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.budget import WILDCARD, Branch, Path, allocate_budget
from millrace.llm.columns import evaluate_once
from millrace.session import materialize_as_table


@dataclass(frozen=True)
class MixConfig:
    """Target weights and token budget for a data mix.

    `weights` is `{name: weight}` or `{name: [weight, {...}]}`, nested once per tree level. The wildcard `*` matches
    every value not named by its siblings, including null. The budget is `budget_tokens` if set, otherwise
    `budget_share` of the total token count. Each document is used at most `max_epochs` times.
    """

    weights: Mapping
    budget_tokens: int | None = None
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0


@dataclass(frozen=True)
class LeafQuota:
    """Token quota for a leaf: `allotted` tokens to sample, given `available` tokens per epoch.

    The quota is met by `epochs` full epochs, plus the documents in the next epoch with an order key <= `cutoff`.
    """

    available: int
    allotted: int
    epochs: int
    cutoff: int | None


def mix_documents(
    docs: DataFrame, config: MixConfig, levels: Sequence[Column], token_count: Column
) -> DataFrame:
    """Return the sampled rows of `docs`, once per zero-based `epoch` they are used in, with that epoch's `order_key`.

    `levels` gives a document's value at each tree level, and `token_count` gives its size; null and negative
    counts are treated as zero. Rows with the same id, including null, share an order key and count as one document.
    Documents are never split, so a leaf can exceed its quota by less than one document. Documents that match no
    leaf are dropped, as are leaves with no tokens.
    """
    tree = _MixTree(config, levels)
    plan = plan_mix(docs, config, levels, token_count)
    full_epochs = tree.by_leaf({path: quota.epochs for path, quota in plan.items()})
    cutoffs = tree.by_leaf({path: quota.cutoff for path, quota in plan.items()})

    def select_epochs(leaf_id: Column) -> Column:
        in_partial_epoch = F.coalesce(
            _order_key(config, full_epochs[leaf_id]) <= cutoffs[leaf_id], F.lit(False)
        )
        return F.filter(
            F.sequence(F.lit(0), full_epochs[leaf_id].cast("int")),
            lambda epoch: (epoch < full_epochs[leaf_id]) | in_partial_epoch,
        )

    sampled = docs.withColumn(
        "epoch", F.explode(evaluate_once(tree.leaf(), select_epochs))
    )
    return sampled.withColumn("order_key", _order_key(config, F.col("epoch")))


def plan_mix(
    docs: DataFrame, config: MixConfig, levels: Sequence[Column], token_count: Column
) -> dict[Path, LeafQuota]:
    """Compute the quota that `mix_documents` samples from each leaf that has tokens."""
    tree = _MixTree(config, levels)
    doc_size = F.greatest(token_count.cast("long"), F.lit(0))
    doc_sizes = materialize_as_table(
        docs.select("doc_id", tree.leaf().alias("leaf"), doc_size.alias("tokens"))
    )
    totals = (
        doc_sizes.groupBy("leaf")
        .agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs"))
        .collect()
    )
    leaf_stats = {
        tree.paths[row.leaf]: row
        for row in totals
        if row.leaf is not None and row.tokens
    }
    budget = config.budget_tokens
    if budget is None:
        budget = round(config.budget_share * sum(row.tokens for row in totals))
    allocations = allocate_budget(
        tree.root,
        budget,
        {path: row.tokens * config.max_epochs for path, row in leaf_stats.items()},
    )
    full_epochs = {
        path: allocations[path] // row.tokens for path, row in leaf_stats.items()
    }
    remainders = {
        path: allocations[path] % row.tokens for path, row in leaf_stats.items()
    }
    bucket_widths = {
        path: 2**62 // math.isqrt(row.docs) for path, row in leaf_stats.items()
    }
    leaf_id = F.col("leaf")
    partial_epoch = doc_sizes.withColumns(
        {
            "key": _order_key(config, tree.by_leaf(full_epochs)[leaf_id]),
            "wanted": tree.by_leaf(remainders)[leaf_id],
            "width": tree.by_leaf(bucket_widths)[leaf_id],
        }
    )
    cutoffs = {
        tree.paths[node_id]: key
        for node_id, key in _compute_cutoffs(
            partial_epoch.filter("wanted > 0")
        ).collect()
    }
    return {
        path: LeafQuota(
            row.tokens, allocations[path], full_epochs[path], cutoffs.get(path)
        )
        for path, row in leaf_stats.items()
    }


def _order_key(config: MixConfig, epoch: Column) -> Column:
    return F.xxhash64(
        F.lit(config.seed).cast("long"),
        epoch.cast("long"),
        F.col("doc_id").cast("long"),
    )


def _compute_cutoffs(df: DataFrame) -> DataFrame:
    """For each leaf, find the key at which the cumulative token count, in key order, reaches `wanted`.

    Tokens are first summed into key-range buckets, and only the bucket containing the cutoff is sorted. A leaf with
    n documents has O(sqrt(n)) buckets, so neither window sees more rows than that.
    """
    bucketed = df.withColumn(
        "range", F.call_function("div", F.col("key"), F.col("width"))
    )
    cutoff_buckets = _find_cumulative_cutoff(bucketed, "range")
    cutoff_bucket_rows = bucketed.drop("wanted").join(
        F.broadcast(cutoff_buckets), ["leaf", "range"]
    )
    return _find_cumulative_cutoff(cutoff_bucket_rows, "key").select("leaf", "key")


def _find_cumulative_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """For each leaf, return the `order_col` value where the running total reaches `wanted`, and the tokens still needed."""
    totals = df.groupBy("leaf", "wanted", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - F.col("tokens")
    remaining = totals.withColumn("wanted", F.col("wanted") - preceding_tokens)
    return remaining.filter(F.col("wanted").between(1, F.col("tokens"))).select(
        "leaf", order_col, "wanted"
    )


class _MixTree:
    """Assigns ids to the nodes of the weight tree and builds column expressions over them."""

    def __init__(self, config: MixConfig, levels: Sequence[Column]):
        self.root = Branch.from_config(config.weights)
        self._branches = list(self.root.walk())
        self.paths = [branch.path for branch in self._branches]
        self._numbers = {path: node_id for node_id, path in enumerate(self.paths)}
        self._levels = [level.cast("string") for level in levels]
        if max(map(len, self.paths)) > len(levels):
            raise ValueError("the weights are nested deeper than there are levels")
        if (
            min(config.budget_tokens or 0, config.budget_share, config.max_epochs - 1)
            < 0
        ):
            raise ValueError(
                "the budget must not be negative, and there must be an epoch"
            )

    def leaf(self, branch: Branch | None = None) -> Column:
        """Return the id of the row's leaf under `branch`, or null if no leaf matches."""
        branch = branch or self.root
        if not branch.children:
            return F.lit(self._numbers[branch.path])
        value = self._levels[len(branch.path)]
        case_expr = F.when(F.lit(False), F.lit(None).cast("int"))
        default = None
        for child in branch.children:
            if child.path[-1] == WILDCARD:
                default = self.leaf(child)
            else:
                case_expr = case_expr.when(value == child.path[-1], self.leaf(child))
        return case_expr.otherwise(default)

    def by_leaf(self, values: Mapping[Path, int | None]) -> Column:
        """Return `values` as an array column indexed by leaf id."""
        return F.array(*(F.lit(values.get(path)).cast("long") for path in self.paths))
