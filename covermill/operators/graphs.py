"""Graph traversal to any depth, in a number of iterations logarithmic in that depth.

Each iteration is materialized to shared storage, so losing an executor recomputes at most one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermill.operators.changes import union_by_name
from covermill.operators.joins import HotKeys, lookup_join
from covermill.sources.scratch import materialize


def connected_components(
    edges: DataFrame, shortcut: Callable[[DataFrame], DataFrame | None] | None = None
) -> DataFrame:
    """Label each node of undirected edges ``(a, b)`` with a representative node as ``component``.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each node merges into the lowest-hashing node among itself and its neighbors,
    which shrinks any graph by a constant factor, and fully contracted components drop out. The
    first iteration uses the minimum node instead, which immediately resolves the many components
    that are stars centered on it. Nodes that have only self-loops are not returned.

    Args:
        shortcut: Callback that receives the materialized edges remaining after each iteration. It
            may return their labels to stop early.
    """
    mappings = []
    edges = _materialize_canonical_edges(edges)
    while not edges.isEmpty():
        if mappings and shortcut and (labels := shortcut(edges)) is not None:
            mappings.append(materialize(labels))
            break
        mapping = materialize(_merge_into_neighbors(edges, seed=len(mappings)))
        mappings.append(mapping)
        contracted = edges
        hot_keys = HotKeys(edges, ["a"], ["b"])
        for endpoint in ("a", "b"):
            endpoint_mapping = mapping.toDF(endpoint, f"merged_{endpoint}")
            contracted = lookup_join(
                contracted, endpoint_mapping, on=[endpoint], hot=hot_keys
            )
        edges = _materialize_canonical_edges(
            contracted.select("merged_a", "merged_b").toDF("a", "b")
        )

    # Propagate labels backward from the last iteration, since it is the smallest.
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, labels.toDF("component", "final"), on=["component"]
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _materialize_canonical_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.where(F.col("a") != F.col("b")).distinct())


def _merge_into_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col) if seed else F.col(node_col)

    min_node = F.when(sort_key("a") <= sort_key("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", sort_key("offer")).alias("component")
    )


def find_roots(nodes: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Find the root ancestor of every ``node`` that has a ``parent``.

    ``nodes`` has one row per scope and node, and a parent refers to a node in the same scope. The
    ``outcome`` is ``resolved`` if the path ends at a node without a parent, ``broken`` if it ends
    at a node whose parent does not exist, or ``cycle``. ``root`` is the last node on the path and
    ``depth`` is the distance to it; both are null for cycles.

    Uses pointer jumping: each iteration extends a pending path with the path of the node it has
    reached, doubling its length. An acyclic chain completes at least one path per iteration, so
    once an iteration completes none, only cycles and the paths leading into them remain.
    """
    join_keys = [*scope, "root"]
    children = nodes.where(F.col("parent").isNotNull()).withColumnRenamed(
        "parent", "root"
    )
    parents = nodes.select(
        *scope, F.col("node").alias("root"), F.isnull("parent").alias("is_top")
    )
    parent_exists = F.col("is_top").isNotNull()
    paths = materialize(
        lookup_join(children, parents, on=join_keys, store_facts=True).select(
            *scope,
            "node",
            F.when(~parent_exists, "broken")
            .when(F.col("is_top"), "resolved")
            .alias("outcome"),
            F.when(parent_exists, F.col("root")).otherwise(F.col("node")).alias("root"),
            parent_exists.cast("long").alias("depth"),
        )
    )

    completed, previous_count = [], None
    while True:
        completed.append(paths.where(F.col("outcome").isNotNull()))
        pending = paths.where(F.col("outcome").isNull())
        pending_count = pending.count()
        if pending_count in (0, previous_count):
            break
        previous_count = pending_count
        next_hops = union_by_name(*completed, pending).select(
            *scope,
            F.col("node").alias("root"),
            F.struct("outcome", "root", "depth").alias("next"),
        )
        paths = materialize(
            lookup_join(pending, next_hops, on=join_keys, how="inner").select(
                *scope,
                "node",
                "next.outcome",
                "next.root",
                (F.col("depth") + F.col("next.depth")).alias("depth"),
            )
        )
    return union_by_name(
        *completed, pending.select(*scope, "node", F.lit("cycle").alias("outcome"))
    )
