"""Built-in queries on stored embeddings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from triptych.functions.distances import SearchConfig
from triptych.operators import neighbors
from triptych.operators.joins import union_all
from triptych.plans.tables import read_table
from triptych.session import run_concurrently
from triptych.sources.scratch import new_scratch_path
from triptych.sources.versions import publish
from triptych.vectors import retrieval
from triptych.vectors.retrieval import DEFAULT_NS


def pairwise_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full distance matrix of the validation vectors, write it for reuse and read it back."""
    return publish(
        neighbors.distance_matrix(_vectors(spark, data_dir, "val")),
        new_scratch_path(spark, "distances"),
    )


def nearest_neighbors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each validation vector, excluding self-matches."""
    val_df = _vectors(spark, data_dir, "val")
    matches = neighbors.nearest_neighbors(val_df, val_df, SearchConfig(k))
    return matches.select("query_id", "place", "neighbor_id", "neighbor_label", "dist")


def top_neighbor_labels(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the ``n`` nearest distinct labels for each validation vector."""
    return retrieval.predicted_labels(_vectors(spark, data_dir, "val"), n)


def retrieval_accuracy(
    spark: SparkSession, data_dir: str, ns: Sequence[int] = DEFAULT_NS
) -> DataFrame:
    """Compute leave-one-out identification accuracy on the validation vectors using Euclidean distance."""
    return retrieval.retrieval_accuracy(_vectors(spark, data_dir, "val"), ns)


def stored_distance_accuracy(
    spark: SparkSession, data_dir: str, ns: Sequence[int] = DEFAULT_NS
) -> DataFrame:
    """Store the validation distances and labels, then compute identification accuracy from those tables alone."""
    output_dir = new_scratch_path(spark, "distances")
    retrieval.store_distances(_vectors(spark, data_dir, "val"), output_dir)
    return retrieval.stored_distance_accuracy(spark, output_dir, ns)


def cosine_retrieval_accuracy(
    spark: SparkSession, data_dir: str, ns: Sequence[int] = DEFAULT_NS
) -> DataFrame:
    """Compute leave-one-out identification accuracy on the validation vectors using cosine similarity."""
    return retrieval.retrieval_accuracy(_vectors(spark, data_dir, "val"), ns, "cosine")


def label_retrieval_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits for each validation identity and the identity it is most often confused with."""
    return retrieval.accuracy_per_label(_vectors(spark, data_dir, "val"))


def distance_threshold_rates(
    spark: SparkSession, data_dir: str, highest: int = 20
) -> DataFrame:
    """Compute true and false accept rates on validation pairs for each integer distance threshold up to ``highest``."""
    rates = retrieval.threshold_rates(
        _vectors(spark, data_dir, "val"), range(1, highest + 1)
    )
    return rates.withColumn("threshold", col("threshold").cast("int"))


def gallery_identification(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Find the ``n`` nearest training identities for each validation vector."""
    return retrieval.identify(
        _vectors(spark, data_dir, "val"), _vectors(spark, data_dir, "train"), n
    )


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the validation vectors into inferred identities by linking nearest neighbours."""
    return retrieval.identity_groups(_vectors(spark, data_dir, "val"))


def _vectors(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    vectors = read_table(spark, data_dir, "image_embeddings")
    return vectors.filter(col("split") == split) if split else vectors
