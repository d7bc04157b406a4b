"""Near-duplicate detection for embeddings using an inverted file with product quantization (IVF-PQ).

A coarse quantizer over the two halves of a vector gives as many inverted lists as the data needs from two small
codebooks (Babenko and Lempitsky, 2012). A vector is stored in its nearest list as subspace codes of its residual, and
probes its nearest few lists with table lookups (Jegou, Douze and Schmid, 2011). Each code is stored with its
quantization error, so the lookups only prune pairs that cannot meet the threshold; the remaining candidates are
verified with exact cosine similarity.

Identical vectors are deduplicated first, and oversized lists are split into tiles. Each tile emits link counts and one
edge per vector instead of every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    expr,
    monotonically_increasing_id,
    posexplode,
    xxhash64,
)

from triptych.functions.vectors import to_lists, to_matrix
from triptych.llm.quantizer import ProductQuantizer
from triptych.operators.components import connected_components, find_component_roots
from triptych.operators.joins import lookup_join
from triptych.session import create_small_dataframe, repartition_small_scan
from triptych.sources.scratch import materialize, scratch_scope

_CODEWORDS = 256
_VECTOR_BATCH_SIZE = 256
# Allows for rounding error in single-precision table lookups.
_TOLERANCE = 1e-3
_MATCH_SCHEMA = "node bigint, root bigint, links bigint"
_IS_VALID_EMBEDDING = "forall(embedding, x -> nvl(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"


@dataclass(frozen=True)
class IndexConfig:
    """IVF-PQ settings. Codebooks are fitted on up to ``sample_rows`` hash-sampled vectors; every vector is indexed.

    A pair is found if either vector has the other's list among its ``probes`` nearest, so more probes improve
    recall. Lists hold about ``list_rows`` vectors, and a task compares up to about ``block_rows`` vectors per side.
    """

    probes: int = 16
    subspaces: int = 16
    list_rows: int = 256
    sample_rows: int = 32_768
    block_rows: int = 8_192


def group_by_embedding(
    vectors: DataFrame, min_cosine: float = 0.95, config: IndexConfig = IndexConfig()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` input row.

    Rows are linked if the index pairs them and their double-precision cosine similarity is at least ``min_cosine``.
    Identical vectors are always linked, including duplicate rows. ``n_links`` counts the other directly linked rows,
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the rows with that id.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never linked, nor are
    vectors of different dimensions. A null id is kept only if its component has no other id. Other columns are
    ignored, and empty input produces empty output.
    """
    cleaned = vectors.selectExpr(
        "vec_id", f"IF({_IS_VALID_EMBEDDING}, embedding, NULL) AS embedding"
    )
    with scratch_scope(vectors.sparkSession) as materialize_result:
        deduplicated = cleaned.filter("embedding IS NOT NULL").groupBy("embedding")
        deduplicated = deduplicated.agg(
            F.min("vec_id").alias("first_id"), count("*").alias("copies")
        )
        nodes = materialize(
            deduplicated.withColumn("node", monotonically_increasing_id())
        )
        matches = materialize(
            _find_similar_vectors(nodes.drop("first_id"), min_cosine, config)
        )

        components = connected_components(
            matches.filter("node != root").selectExpr(
                "node AS source", "root AS target"
            )
        )
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        assignments = nodes.join(link_counts, "node", "left").join(
            components, "node", "left"
        )
        n_links_expr = "copies - 1 + nvl(links, 0) AS n_links"
        assignments = materialize(
            assignments.selectExpr(
                "embedding",
                "first_id",
                n_links_expr,
                "nvl(component, node) AS component",
            )
        )
        canonical_ids = assignments.groupBy("component").agg(
            F.min("first_id").alias("leader")
        )
        linked_nodes = materialize_result(
            lookup_join(assignments.filter("n_links > 0"), canonical_ids, "component")
        )
    return lookup_join(cleaned, linked_nodes, "embedding").selectExpr(
        "vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(leader, vec_id) AS component_id",
        "vec_id <=> nvl(leader, vec_id) AS kept",
    )


def _find_similar_vectors(
    nodes: DataFrame, min_cosine: float, config: IndexConfig
) -> DataFrame:
    """Return one row per tile and linked ``node``, with its ``links`` count and component ``root`` in that tile."""
    spark = nodes.sparkSession
    num_nodes, width = nodes.selectExpr("count(*)", "max(size(embedding))").first()
    if not num_nodes:
        return create_small_dataframe(spark, [], _MATCH_SCHEMA)
    sample_key = F.abs(xxhash64("embedding") / 2.0**63)
    sample = nodes.filter(
        sample_key <= 2 * max(config.sample_rows, _CODEWORDS) / num_nodes
    ).orderBy(sample_key)
    sample = sample.limit(config.sample_rows).toArrow()["embedding"].combine_chunks()
    width += -width % math.lcm(2, config.subspaces)
    fitted_index = _IvfPqIndex.fit(
        _normalize_and_pad(sample, width),
        math.ceil(num_nodes / config.list_rows),
        config.subspaces,
    )
    codebooks = spark.sparkContext.broadcast(
        (fitted_index.coarse.codebooks, fitted_index.fine.codebooks)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _IvfPqIndex(*map(ProductQuantizer, codebooks.value))
        for batch in batches:
            for start in range(0, batch.num_rows, _VECTOR_BATCH_SIZE):
                yield index.encode(
                    batch.slice(start, _VECTOR_BATCH_SIZE), config.probes
                )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _IvfPqIndex(*map(ProductQuantizer, codebooks.value)).search(
            tile, min_cosine
        )

    schema = f"{nodes.schema.toDDL()}, lists array<bigint>, codes array<tinyint>, error float"
    tiles = _assign_tiles(
        materialize(repartition_small_scan(nodes).mapInArrow(encode_batches, schema)),
        config.block_rows,
    )
    return tiles.groupBy("list", "query_block", "stored_block").applyInArrow(
        search_tile, _MATCH_SCHEMA
    )


def _assign_tiles(encoded: DataFrame, block_rows: int) -> DataFrame:
    """Assign each vector to tiles: as a query in every list it probes, and with its codes in its nearest list."""
    entries = encoded.select(
        "*", posexplode(concat(F.slice("lists", 1, 1), "lists")).alias("probe", "list")
    )
    block_counts = entries.groupBy("list").agg(
        expr(f"count_if(probe > 0) DIV {block_rows} + 1 AS query_blocks"),
        expr(f"count_if(probe = 0) DIV {block_rows} + 1 AS stored_blocks"),
    )
    oversized_lists = materialize(block_counts.filter("query_blocks > 1"))
    with_block_counts = lookup_join(entries, oversized_lists, "list").fillna(
        1, ["query_blocks", "stored_blocks"]
    )
    replicated = with_block_counts.selectExpr(
        "*",
        "explode(sequence(0L, IF(probe = 0, query_blocks, stored_blocks) - 1)) AS other",
    )
    return replicated.selectExpr(
        "list",
        "IF(probe = 0, other, pmod(xxhash64(node), query_blocks)) AS query_block",
        "IF(probe = 0, pmod(xxhash64(node), stored_blocks), other) AS stored_block",
        "node",
        "copies",
        "embedding",
        "lists[0] AS home",
        *(
            f"IF(probe = 0, {name}, NULL) AS {name}"
            for name in ("lists", "codes", "error")
        ),
    )


@dataclass(frozen=True)
class _IvfPqIndex:
    """IVF-PQ index of unit vectors. Each ``coarse`` codeword pair identifies a list; ``fine`` encodes the residual."""

    coarse: ProductQuantizer
    fine: ProductQuantizer

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int) -> _IvfPqIndex:
        sample = sample.astype(np.float32)
        coarse = ProductQuantizer.fit(sample, 2, math.isqrt(lists - 1) + 1)
        return cls(
            coarse,
            ProductQuantizer.fit(
                sample - coarse.decode(coarse.encode(sample)), subspaces, _CODEWORDS
            ),
        )

    def encode(self, batch: pa.RecordBatch, probes: int) -> pa.RecordBatch:
        """Append the nearest ``lists`` in order, residual ``codes`` for the first, and the quantization ``error``."""
        unit_vectors = self._units(batch["embedding"]).astype(np.float32)
        lists = self._nearest_lists(unit_vectors, probes)
        residuals = unit_vectors - self._centres(lists[:, 0])
        codes = self.fine.encode(residuals)
        errors = np.linalg.norm(residuals - self.fine.decode(codes), axis=1)
        new_columns = {
            "lists": to_lists(lists),
            "codes": to_lists(codes.astype(np.int8)),
            "error": errors,
        }
        return pa.record_batch(
            dict(zip(batch.column_names, batch.columns)) | new_columns
        )

    def search(self, tile: pa.Table, min_cosine: float) -> pa.Table:
        """Reduce the links between a tile's queries and its stored vectors to counts and a spanning forest."""
        nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
        row_counts = tile["copies"].to_numpy()
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for stored_rows, query_rows in self._links(tile, min_cosine):
            np.add.at(link_counts, node_indices[stored_rows], row_counts[query_rows])
            np.add.at(link_counts, node_indices[query_rows], row_counts[stored_rows])
            roots = find_component_roots(
                len(nodes),
                roots[node_indices[stored_rows]],
                roots[node_indices[query_rows]],
            )[roots]
        return pa.table(
            {"node": nodes, "root": nodes[roots], "links": link_counts}
        ).filter(link_counts > 0)

    def _links(
        self, tile: pa.Table, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of linked pairs as the row indices of the stored vectors and the queries."""
        is_stored = tile["codes"].is_valid().to_numpy()
        stored_rows = np.flatnonzero(is_stored)
        all_query_rows = np.flatnonzero(~is_stored)
        if not len(stored_rows):
            return
        embeddings = tile["embedding"].combine_chunks()
        unit_vectors = self._units(embeddings)
        widths = embeddings.value_lengths().to_numpy()
        nodes = tile["node"].to_numpy()
        assigned_lists = tile["home"].to_numpy()
        residuals = (
            unit_vectors - self._centres(assigned_lists[stored_rows[:1]])
        ).astype(np.float32)
        codes = to_matrix(tile["codes"].drop_null()).view(np.uint8)
        probed_lists = to_matrix(tile["lists"].drop_null())
        max_sq_distances = (
            np.square(
                math.sqrt(2 - 2 * min_cosine) + tile["error"].drop_null().to_numpy()
            )
            + _TOLERANCE
        )

        for start in range(0, len(all_query_rows), _VECTOR_BATCH_SIZE):
            query_rows = all_query_rows[start : start + _VECTOR_BATCH_SIZE]
            is_candidate = (
                self.fine.squared_distances(codes, residuals[query_rows])
                <= max_sq_distances[:, None]
            )
            candidates = np.flatnonzero(is_candidate.any(axis=1))
            query_rows = query_rows[is_candidate.any(axis=0)]
            candidate_rows = stored_rows[candidates]
            is_link = (
                unit_vectors[candidate_rows] @ unit_vectors[query_rows].T >= min_cosine
            ) & (widths[candidate_rows, None] == widths[query_rows])
            # Vectors that probe each other's lists are compared twice, so only count the smaller node's query.
            is_mutual_probe = (
                probed_lists[candidates, :, None] == assigned_lists[query_rows]
            ).any(axis=1)
            rows, columns = np.nonzero(
                is_link
                & ~(
                    is_mutual_probe & (nodes[candidate_rows, None] <= nodes[query_rows])
                )
            )
            yield candidate_rows[rows], query_rows[columns]

    def _nearest_lists(self, unit_vectors: np.ndarray, probes: int) -> np.ndarray:
        """Return each vector's ``probes`` nearest lists. Only pairs of each half's nearest codewords can qualify."""
        tables = self.coarse.tables(unit_vectors).transpose(0, 2, 1)
        nearest_codes = tables.argsort(axis=2, kind="stable")[:, :, :probes]
        distances = np.take_along_axis(tables, nearest_codes, axis=2)
        list_distances = (distances[0][:, :, None] + distances[1][:, None, :]).reshape(
            len(unit_vectors), -1
        )
        lists = (
            nearest_codes[0][:, :, None] * tables.shape[2]
            + nearest_codes[1][:, None, :]
        ).reshape(len(unit_vectors), -1)
        return np.take_along_axis(
            lists, list_distances.argsort(axis=1, kind="stable")[:, :probes], axis=1
        )

    def _centres(self, lists: np.ndarray) -> np.ndarray:
        return self.coarse.decode(
            np.column_stack(np.divmod(lists, self.coarse.codebooks.shape[1]))
        )

    def _units(self, embeddings: pa.ListArray) -> np.ndarray:
        return _normalize_and_pad(embeddings, 2 * self.coarse.codebooks.shape[2])


def _normalize_and_pad(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize the vectors in double precision and zero-pad them to ``width``."""
    matrix = np.zeros((len(embeddings), width))
    matrix[np.arange(width) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten()
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
