"""Connected components of a document graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from covermill.llm.tasks import Batches, Columns, map_batches
from covermill.operators.graphs import connected_components
from covermill.sources.scratch import materialize

# A single task processes this many edges in about a second, using less than 100 MB.
_MAX_REMAINING_EDGES = 500_000


def document_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (a representative node) for documents in edges ``(a, b)``.

    Distributed graph contraction resolves most components in the first iteration. Once the edge
    count is small enough, a single task labels the rest to avoid many iterations over a tiny graph.
    """
    return materialize(
        connected_components(edges, shortcut=_label_remaining_components)
    )


def _label_remaining_components(edges: DataFrame) -> DataFrame | None:
    if edges.count() > _MAX_REMAINING_EDGES:
        return None
    return map_batches(edges.coalesce(1), _union_find, "node long, component long")


def _union_find(batches: Batches) -> Iterator[Columns]:
    """Union by smallest adjacent root and compress paths until no edge connects two trees."""
    endpoints = np.hstack(
        [[batch["a"].to_numpy(), batch["b"].to_numpy()] for batch in batches]
    )
    nodes = np.unique(endpoints)
    edges = np.searchsorted(nodes, endpoints)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield nodes, nodes[roots]
