"""Link similar members within groups of any size without enumerating all pairs.

Each task processes a bounded *tile* (a pair of blocks) of a group and returns its spanning forest.
A group that is too large for one tile is processed in two passes:

1. The group is hash-partitioned into blocks, and a few *anchors* are replicated to every block.
   The members connected to the most common root form the group's *core*, which spans blocks.
2. Only the non-core (*loose*) members are compared with all others, one block pair at a time.

Large clusters of near duplicates therefore take linear time, with no loss of connectivity. Only
mutually dissimilar members require quadratic work, which is distributed across many tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermill.llm.tasks import Batches, Columns, rebatch_by_group, map_batches
from covermill.operators.joins import lookup_join, get_shuffle_partitions
from covermill.sources.scratch import materialize

# Takes a member index and candidate indices within a tile; returns a mask of the linked candidates.
Comparison = Callable[[int, np.ndarray], np.ndarray]
ComparisonFactory = Callable[[pa.Array], Comparison]

# The target block size is the total bytes per shuffle partition, clamped to this range.
_LEAST_BLOCK_BYTES = 1 << 18
_GREATEST_BLOCK_BYTES = 1 << 21

# Per-member overhead added to the payload size, since comparison cost grows with the member count.
_MEMBER_BYTES = 1 << 10

_ANCHORS = 8

# Members are compared only with the opposite side (-1 vs. 1). Side 0 is compared with itself.
_BOTH_SIDES = 0

_TILE_KEY = ["group", "block", "other_block"]


def link_within_groups(members: DataFrame, comparison: ComparisonFactory) -> DataFrame:
    """Return edges ``(a, b)`` that preserve the connected components of all within-group links.

    Args:
        members: Rows with non-null ``group``, ``doc_id`` and binary ``payload`` columns.
        comparison: Factory that builds a tile's comparison function from its payloads.
    """
    members = materialize(
        members.withColumn("bytes", F.length("payload") + _MEMBER_BYTES)
    )
    group_sizes = members.groupBy("group").agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("size")
    )
    total_bytes, max_group_bytes = group_sizes.agg(
        F.sum("bytes"), F.max("bytes")
    ).first()
    bytes_per_partition = (total_bytes or 0) // get_shuffle_partitions(members)
    block_bytes = min(
        max(bytes_per_partition, _LEAST_BLOCK_BYTES), _GREATEST_BLOCK_BYTES
    )

    n_blocks = F.least(
        _block_count(F.col("bytes"), block_bytes), _block_count(F.col("size"), _ANCHORS)
    )
    large_groups = group_sizes.select("group", "size", n_blocks.alias("blocks")).where(
        F.col("blocks") > 1
    )
    if (max_group_bytes or 0) <= block_bytes:
        return _roots_to_edges(
            _link_within_blocks(members, large_groups.limit(0), comparison)
        )
    large_groups = materialize(large_groups)
    roots = materialize(_link_within_blocks(members, large_groups, comparison))
    cross_block_roots = _link_across_blocks(members, large_groups, roots, comparison)
    return _roots_to_edges(roots.unionByName(cross_block_roots))


def _roots_to_edges(roots: DataFrame) -> DataFrame:
    return roots.select(F.col("root").alias("a"), F.col("doc_id").alias("b"))


def _block_count(total: Column, per_block: int) -> Column:
    return F.ceil(total / per_block).cast("int")


def _link_within_blocks(
    members: DataFrame, large_groups: DataFrame, comparison: ComparisonFactory
) -> DataFrame:
    with_sizes = lookup_join(members, large_groups, on=["group"])
    n_blocks = F.coalesce("blocks", F.lit(1))
    is_anchor = F.coalesce(
        F.pmod(F.xxhash64("doc_id"), F.col("size")) < _ANCHORS, F.lit(False)
    )
    block_ids = F.when(is_anchor, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        F.array(F.pmod(F.hash("doc_id"), n_blocks))
    )
    tile_members = with_sizes.withColumn("block", F.explode(block_ids)).withColumns(
        {"other_block": F.col("block"), "side": F.lit(_BOTH_SIDES), "leads": is_anchor}
    )
    return _link_tiles(tile_members, comparison)


def _link_across_blocks(
    members: DataFrame,
    large_groups: DataFrame,
    roots: DataFrame,
    comparison: ComparisonFactory,
) -> DataFrame:
    cores = materialize(_find_group_cores(large_groups, roots))
    core_members = (
        lookup_join(
            roots, cores.select("group", "root"), on=["group", "root"], how="inner"
        )
        .select("group", "doc_id", F.lit(True).alias("in_core"))
        .distinct()
    )
    with_core_flag = lookup_join(members, cores, on=["group"], how="inner").join(
        core_members, ["group", "doc_id"], "left"
    )

    # Loose blocks are numbered first and paired with every block. Core-core pairs are skipped.
    n_loose, n_core, own_block, paired_block = (
        F.col(name) for name in ("loose_blocks", "core_blocks", "own", "met")
    )
    in_core = F.isnotnull("in_core") | F.col("doc_id").eqNullSafe(F.col("root"))
    member_hash = F.xxhash64("doc_id", "group")
    block_id = F.when(in_core, n_loose + F.pmod(member_hash, n_core)).otherwise(
        F.pmod(member_hash, n_loose)
    )
    n_paired_blocks = F.when(in_core, n_loose).otherwise(n_loose + n_core)
    tile_columns = {
        "block": F.least(own_block, paired_block),
        "other_block": F.greatest(own_block, paired_block),
        "side": F.signum(own_block - paired_block).cast("int"),
        "leads": in_core,
        "doc_id": F.when(in_core, F.col("root")).otherwise(F.col("doc_id")),
    }
    tile_members = with_core_flag.withColumn("own", block_id).withColumn(
        "met", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    )
    return _link_tiles(tile_members.withColumns(tile_columns), comparison)


def _find_group_cores(large_groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each large group's most common ``root`` and its core and loose block counts."""
    root_counts = roots.groupBy("group", "root").agg(
        F.count_distinct("doc_id").alias("followers")
    )
    top_roots = root_counts.groupBy("group").agg(
        F.max(F.struct("followers", "root")).alias("best")
    )
    core_fraction = F.zeroifnull("best.followers") / F.col("size")

    def allocate_blocks(fraction: Column) -> Column:
        return F.greatest(F.ceil(fraction * F.col("blocks")), F.lit(1))

    return large_groups.join(top_roots, "group", "left").select(
        "group",
        "best.root",
        allocate_blocks(1 - core_fraction).alias("loose_blocks"),
        allocate_blocks(core_fraction).alias("core_blocks"),
    )


def _link_tiles(tile_members: DataFrame, comparison: ComparisonFactory) -> DataFrame:
    """Return the ``root`` of each linked member per tile, preferring ``leads`` rows as roots."""
    tiles = (
        tile_members.select(*_TILE_KEY, "leads", "side", "doc_id", "payload")
        .repartition(get_shuffle_partitions(tile_members), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, F.desc("leads"), "doc_id")
    )
    find_roots = partial(_find_tile_roots, comparison)
    return map_batches(tiles, find_roots, "group long, doc_id long, root long")


def _find_tile_roots(
    comparison: ComparisonFactory, batches: Batches
) -> Iterator[Columns]:
    for batch, bounds in rebatch_by_group(batches, _TILE_KEY):
        doc_ids = batch["doc_id"].to_numpy()
        sides = batch["side"].to_numpy()
        roots = doc_ids.copy()
        for start, end in pairwise(bounds):
            compare = comparison(batch["payload"][start:end])
            roots[start:end] = doc_ids[
                start + _find_component_roots(compare, sides[start:end])
            ]
        is_linked = roots != doc_ids
        yield batch["group"].filter(is_linked), doc_ids[is_linked], roots[is_linked]


def _find_component_roots(compare: Comparison, sides: np.ndarray) -> np.ndarray:
    """Return the lowest index in each member's component, comparing only to unvisited members."""
    roots = np.arange(len(sides))
    unvisited = np.arange(len(sides))
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            member = frontier.pop()
            candidates = unvisited[sides[unvisited] == -sides[member]]
            if len(candidates) and len(
                neighbors := candidates[compare(member, candidates)]
            ):
                roots[neighbors] = root
                frontier.extend(neighbors)
                unvisited = unvisited[roots[unvisited] != root]
    return roots
