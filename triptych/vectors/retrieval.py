"""Evaluate nearest-neighbour identity retrieval.

A vector's predicted labels are the distinct labels of all other vectors, ranked by each label's nearest match.
This differs from both k-NN voting and taking the labels of the k nearest vectors. A singleton label is always a miss.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct

from triptych.functions.distances import SearchConfig
from triptych.functions.metrics import is_top_n_hit
from triptych.operators.approximate import approximate_neighbors
from triptych.operators.components import connected_components
from triptych.operators.joins import lookup_join
from triptych.operators.neighbors import distance_matrix, nearest_neighbors, pair_counts
from triptych.operators.ranking import top_k_per_group
from triptych.sources.scratch import materialize
from triptych.sources.versions import publish, read_published

DEFAULT_NS = (1, 5)

_BATCHES_PER_CHUNK = 32


def predicted_labels(
    vectors: DataFrame, n: int = 5, metric: str = "euclidean"
) -> DataFrame:
    """Return ``(vec_id, label, predicted_labels)`` with each vector's top ``n`` predicted labels."""
    return _collect_predicted_labels(
        vectors,
        nearest_neighbors(
            vectors, vectors, SearchConfig(n, by_label=True, metric=metric)
        ),
    )


def top_n_accuracy(
    predictions: DataFrame, cutoffs: Sequence[int] = DEFAULT_NS
) -> DataFrame:
    """Compute ``num_vectors``, ``hits`` and ``accuracy`` per cutoff ``n``. A hit has its true label in the top n."""
    hit_counts = [
        struct(
            lit(n).alias("n"),
            count_if(is_top_n_hit("label", "predicted_labels", n)).alias("hits"),
        )
        for n in cutoffs
    ]
    totals = predictions.agg(
        F.count("*").alias("num_vectors"), array(*hit_counts).alias("per_n")
    )
    return totals.select("num_vectors", inline("per_n")).selectExpr(
        "n", "num_vectors", "hits", "try_divide(hits, num_vectors) AS accuracy"
    )


def retrieval_accuracy(
    vectors: DataFrame, cutoffs: Sequence[int] = DEFAULT_NS, metric: str = "euclidean"
) -> DataFrame:
    """Compute leave-one-out :func:`top_n_accuracy` using a single exact search."""
    return top_n_accuracy(predicted_labels(vectors, max(cutoffs), metric), cutoffs)


def approximate_accuracy(
    vectors: DataFrame, cutoffs: Sequence[int] = DEFAULT_NS, probes: int | None = None
) -> DataFrame:
    """Compute :func:`retrieval_accuracy` over all vectors using an approximate nearest-neighbour index."""
    matches = approximate_neighbors(
        vectors, SearchConfig(max(cutoffs), by_label=True), probes=probes
    )
    return top_n_accuracy(_collect_predicted_labels(vectors, matches), cutoffs)


def store_distances(vectors: DataFrame, folder: str) -> None:
    """Publish the vectors' ``labels`` and pairwise ``distances`` under ``folder``."""
    publish(vectors.select("vec_id", "label"), f"{folder}/labels")
    publish(distance_matrix(vectors), f"{folder}/distances")


def stored_distance_accuracy(
    spark: SparkSession, folder: str, cutoffs: Sequence[int] = DEFAULT_NS
) -> DataFrame:
    """Compute :func:`retrieval_accuracy` and ``num_distances`` using only the output of :func:`store_distances`."""
    labels, distances = (
        read_published(spark, f"{folder}/{name}") for name in ("labels", "distances")
    )
    neighbor_labels = labels.toDF("neighbor_id", "neighbor_label")
    pairs = lookup_join(
        distances.where("query_id != neighbor_id"),
        neighbor_labels,
        "neighbor_id",
        "inner",
    )
    sort_columns = ["dist", "neighbor_id"]
    candidates = pairs.mapInArrow(
        partial(_nearest_labels, max(cutoffs)), pairs.schema.toNullable()
    )
    nearest_per_label = top_k_per_group(
        candidates, ["query_id", "neighbor_label"], sort_columns, 1
    ).drop("place")
    matches = top_k_per_group(
        nearest_per_label, ["query_id"], sort_columns, max(cutoffs)
    )
    accuracies = top_n_accuracy(_collect_predicted_labels(labels, matches), cutoffs)
    return accuracies.selectExpr(
        "n", "num_vectors", f"{distances.count()}L AS num_distances", "hits", "accuracy"
    )


def accuracy_per_label(
    vectors: DataFrame, cutoffs: Sequence[int] = DEFAULT_NS
) -> DataFrame:
    """Return each label's vector count, hits at each cutoff, and most frequent incorrect top-1 prediction."""
    hit_counts = {
        f"hits_{n}": count_if(is_top_n_hit("label", "predicted_labels", n))
        for n in cutoffs
    }
    confusion_counts = (
        predicted_labels(vectors, max(cutoffs))
        .groupBy("label", expr("nullif(get(predicted_labels, 0), label) AS mistake"))
        .agg(
            F.count("*").alias("num_vectors"),
            *(count.alias(name) for name, count in hit_counts.items()),
        )
    )
    return confusion_counts.groupBy("label").agg(
        *(F.sum(name).alias(name) for name in ("num_vectors", *hit_counts)),
        expr(
            "min_by(mistake, (-num_vectors, mistake)) FILTER (WHERE mistake IS NOT NULL) AS confused_with"
        ),
    )


def threshold_rates(vectors: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Return the counts and rates of same-label and different-label pairs accepted at each distance threshold."""
    return pair_counts(vectors, thresholds).selectExpr(
        "threshold",
        "same_accepted",
        "other_accepted",
        "try_divide(same_accepted, same_pairs) AS true_accept_rate",
        "try_divide(other_accepted, other_pairs) AS false_accept_rate",
    )


def identify(queries: DataFrame, gallery: DataFrame, n: int = 5) -> DataFrame:
    """Return each query's ``n`` nearest gallery identities with their best match. The inputs must not share ids."""
    return nearest_neighbors(
        queries, gallery, SearchConfig(n, by_label=True)
    ).selectExpr(
        "query_id",
        "place",
        "neighbor_id AS match_id",
        "neighbor_label AS match_label",
        "dist",
        "neighbor_label = query_label AS is_correct",
    )


def identity_groups(vectors: DataFrame) -> DataFrame:
    """Group vectors into connected components of the nearest-neighbour graph, identified by their smallest id.

    Labels are used only for ``group_purity``, the fraction of a group that has its most frequent label.
    """
    edges = nearest_neighbors(vectors, vectors, SearchConfig(1)).selectExpr(
        "query_id AS source", "neighbor_id AS target"
    )
    components = connected_components(materialize(edges)).withColumnRenamed(
        "node", "vec_id"
    )
    members = materialize(
        vectors.join(components, "vec_id", "left").selectExpr(
            "vec_id", "label", "coalesce(component, vec_id) AS component"
        )
    )
    label_counts = members.groupBy("component", "label").agg(
        F.count("*").alias("size"), F.min("vec_id").alias("first")
    )
    group_stats = label_counts.groupBy("component").agg(
        F.min("first").alias("group_id"),
        F.sum("size").alias("group_size"),
        (F.max("size") / F.sum("size")).alias("group_purity"),
    )
    return lookup_join(members, group_stats, "component").drop("component", "label")


def _nearest_labels(
    n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the nearest row for each of a query's top ``n`` labels, per bounded chunk of a partition."""
    for chunk in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_CHUNK)):
        sort_indices = pc.sort_indices(
            chunk, [(name, "ascending") for name in ("query_id", "dist", "neighbor_id")]
        )
        sorted_pdf = (
            chunk.select(["query_id", "neighbor_label"])
            .take(sort_indices)
            .to_pandas(types_mapper=pd.ArrowDtype)
        )
        top_indices = (
            sorted_pdf.drop_duplicates().groupby("query_id").head(n).index.to_numpy()
        )
        yield from chunk.take(sort_indices.take(top_indices)).to_batches()


def _collect_predicted_labels(vectors: DataFrame, matches: DataFrame) -> DataFrame:
    ranked_labels = expr(
        "sort_array(collect_list((place, neighbor_label))).neighbor_label AS labels"
    )
    labels_per_query = matches.groupBy(col("query_id").alias("vec_id")).agg(
        ranked_labels
    )
    return vectors.join(labels_per_query, "vec_id", "left").selectExpr(
        "vec_id", "label", "coalesce(labels, array()) AS predicted_labels"
    )
