"""Connected components by iterative graph contraction.

Each task contracts the components of its own edges to local roots. A node that appears in several tasks links their
roots, and those links form a smaller graph that is contracted in turn. Roots are picked in a new pseudo-random
order in each pass, so even a long chain takes a logarithmic number of passes (Lacki, Mirrokni and Wlodarczyk,
"Connected Components at Scale via Local Contractions", 2018).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triptych.operators.joins import lookup_join
from triptych.sources.scratch import materialize

MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return ``(node, component)`` for each endpoint of the undirected ``(source, target)`` edges.

    ``component`` is an arbitrary representative node of the connected component.
    """
    levels = []
    for level in count():
        local_roots = _find_local_components(edges, level, edges_in_memory)
        # A node has one row per chunk of edges that it occurs in, not one per edge.
        with_parent = local_roots.withColumn(
            "parent", F.min("root").over(Window.partitionBy("node"))
        )
        edges = materialize(
            with_parent.filter("root != parent")
            .selectExpr("root AS source", "parent AS target")
            .distinct()
        )
        levels.append(local_roots.groupBy("node").agg(F.min("root").alias("component")))
        if edges.isEmpty():
            break

    components = levels.pop()
    for level_components in reversed(levels):
        merged = components.selectExpr("node AS component", "component AS merged")
        components = lookup_join(level_components, merged, "component").selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components


def find_component_roots(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component. Runs within a single task, on nodes numbered from 0."""
    roots = np.arange(num_nodes)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[sources] != roots[targets]
        sources = roots[sources[is_unmerged]]
        targets = roots[targets[is_unmerged]]
    return roots


def _find_local_components(
    edges: DataFrame, level: int, edges_in_memory: int
) -> DataFrame:
    """Return ``(node, root)`` per edge chunk. Range partitioning colocates a node's edges unless it has very many."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    ranked_edges = bidirectional_edges.repartitionByRange(
        "source", "target"
    ).selectExpr(
        "*",
        f"xxhash64({level}, source) AS source_rank",
        f"xxhash64({level}, target) AS target_rank",
    )
    node_type = edges.schema["source"].dataType.simpleString()
    return materialize(
        ranked_edges.mapInArrow(
            partial(_contract_edge_chunks, edges_in_memory),
            f"node {node_type}, root {node_type}",
        )
    )


def _contract_edge_chunks(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= limit:
            yield _contract_edges(pa.Table.from_batches(buffer))
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _contract_edges(pa.Table.from_batches(buffer))


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to the lowest-ranked node of its local component."""
    endpoints = pa.concat_arrays(
        edges["source"].chunks + edges["target"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["source_rank"].to_numpy(), edges["target_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    roots = find_component_roots(
        len(rank_order), *np.argsort(rank_order)[codes].reshape(2, -1)
    )
    return pa.record_batch(
        {
            "node": endpoints.dictionary.take(rank_order),
            "root": endpoints.dictionary.take(rank_order[roots]),
        }
    )
