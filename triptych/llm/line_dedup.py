"""Corpus-wide deduplication of exact and near-duplicate lines.

Exact duplicates are collapsed first. Each distinct line gets a MinHash signature of its character shingles, and LSH
banding assigns it to buckets. Candidate pairs are verified by exact Jaccard similarity and clustered with union-find.
The default similarity uses only DataFrame functions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    explode,
    expr,
    getbit,
    posexplode,
    shiftright,
    split,
    struct,
    transform,
    xxhash64,
)

from triptych.llm.documents import document_key, has_words, unpack_row, pack_row
from triptych.llm.line_similarity import PARITY_COLUMNS, LineSimilarity
from triptych.llm.union_find import find, union_find
from triptych.operators.joins import lookup_join, prefilter_for_join
from triptych.sources.scratch import materialize, scratch_scope


def remove_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Keep the first line, by ``doc_id`` then position, of each connected component of exact or near-duplicates.

    Returns every row with the deduplicated ``text``, plus ``n_lines`` and ``n_removed``. These replace input columns
    of the same names; all others pass through. Lines are split on line feeds and compared verbatim, at any length.
    Blank lines are always retained. A null text stays null and has zero lines, and null ids sort last. Rows with the
    same id and text are treated as one document and get the same result. Empty input produces empty output.
    """
    with scratch_scope(docs.sparkSession) as persist_result:
        lines = materialize(_get_distinct_lines(docs))
        retained_bitmaps = persist_result(
            _build_retained_line_bitmaps(
                lines.select("origin"), _find_duplicate_lines(lines, similarity)
            )
        )

    docs_with_bitmaps = lookup_join(
        docs.select(document_key().alias("key"), pack_row()),
        retained_bitmaps.hint("shuffle_hash"),
        "key",
    )
    docs_with_lines = docs_with_bitmaps.select(
        "row", "kept", split("row.text", "\n").alias("lines")
    )
    bitmap = expr(
        "transform(sequence(0, array_size(lines) >> 6), word -> nvl(kept[word], 0))"
    )

    def is_retained(bitmap_words: Column, line: Column, line_no: Column) -> Column:
        return (
            getbit(bitmap_words[shiftright(line_no, 6)], line_no % 64) == 1
        ) | ~has_words(line)

    retained_lines = transform(
        array(bitmap),
        lambda bitmap_words: F.filter("lines", partial(is_retained, bitmap_words)),
    )[0]
    return unpack_row(
        docs_with_lines.withColumn("staying", retained_lines),
        text=array_join("staying", "\n"),
        n_lines=expr("nvl(array_size(lines), 0L)"),
        n_removed=expr("nvl(array_size(lines) - array_size(staying), 0L)"),
    )


def _get_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct ``line``, its first occurrence (``origin``) and a ``line_id`` (lower for frequent lines)."""
    lines = docs.select(document_key().alias("key"), "text")
    lines = lines.select(
        "key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    distinct_lines = (
        lines.filter(has_words(col("line")))
        .groupBy(xxhash64("line").alias("hash"), "line")
        .agg(
            F.min(struct("key", "line_no")).alias("origin"), count("*").alias("copies")
        )
    )
    line_id_expr = (
        "monotonically_increasing_id() - shiftleft(bigint(log2(copies)), 57) AS line_id"
    )
    return distinct_lines.selectExpr(line_id_expr, "line", "origin")


def _build_retained_line_bitmaps(
    origins: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Build a bitmap (a map of 64-bit words) per document ``key``, marking its ``origins`` not in ``duplicates``."""
    bit_positions = (
        origins.union(duplicates)
        .select("origin.*")
        .selectExpr("key.*", "line_no >> 6 AS word", "line_no & 63 AS bit")
    )
    key_columns = bit_positions.drop("word", "bit").columns
    bitmap_words = bit_positions.groupBy(*key_columns, "word").agg(
        expr("bit_xor(1L << bit) AS bits")
    )
    grouped_by_doc = bitmap_words.groupBy(struct(*key_columns).alias("key"))
    return grouped_by_doc.agg(
        expr("map_from_entries(collect_list((word, bits))) AS kept")
    )


def _find_duplicate_lines(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the ``origin`` of each distinct line that shares a connected component with an earlier line.

    The first pass compares each line only with its bucket's pivot (the most frequent line), which merges large clusters
    of near-duplicates in linear time. The second compares pairs still in different components, so no merge is missed.
    """
    bucket_members = materialize(
        _find_candidate_buckets(materialize(similarity.buckets(lines)))
    )
    candidate_ids = materialize(bucket_members.select("line_id").distinct())
    candidates = materialize(
        prefilter_for_join(lines, candidate_ids, "line_id").join(
            candidate_ids.hint("shuffle_hash"), "line_id"
        )
    )
    pivot_pairs = bucket_members.filter("line_id != pivot").selectExpr(
        "pivot AS source", "line_id AS target"
    )
    pivot_roots = union_find(_verify_pairs(pivot_pairs, candidates, similarity))
    cross_group_edges = _verify_pairs(
        _find_cross_group_candidates(
            bucket_members, pivot_roots, candidates, similarity
        ),
        candidates,
        similarity,
    )
    merged_roots = union_find(
        find(find(cross_group_edges, "source", pivot_roots), "target", pivot_roots)
    )

    line_roots = find(
        find(candidates.selectExpr("origin", "line_id AS root"), "root", pivot_roots),
        "root",
        merged_roots,
    )
    first_origins = line_roots.groupBy("root").agg(F.min("origin").alias("first"))
    return (
        lookup_join(line_roots, first_origins, "root")
        .filter("origin != first")
        .select("origin")
    )


def _find_candidate_buckets(line_buckets: DataFrame) -> DataFrame:
    """Return ``(line_id, bucket, pivot)`` for buckets that contain more than one line."""
    bucket_members = line_buckets.select(
        "line_id", explode("buckets").alias("bucket")
    ).filter("bucket IS NOT NULL")
    bucket_sizes = bucket_members.groupBy("bucket").agg(
        F.min("line_id").alias("pivot"), count("*").alias("size")
    )
    candidate_buckets = materialize(bucket_sizes.filter("size > 1").drop("size"))
    return lookup_join(
        prefilter_for_join(bucket_members, candidate_buckets, "bucket"),
        candidate_buckets.hint("shuffle_hash"),
        "bucket",
        "inner",
    )


def _find_cross_group_candidates(
    bucket_members: DataFrame,
    roots: DataFrame,
    lines: DataFrame,
    similarity: LineSimilarity,
) -> DataFrame:
    """Return candidate pairs of lines that share a bucket but have different union-find roots.

    A bucket's largest group is never self-joined. Each differing parity bit implies a shingle that occurs in only one
    of the two lines, so the join condition uses Hamming distance to prune dissimilar pairs before they are emitted.
    """
    member_roots = find(
        bucket_members.filter("line_id != pivot").selectExpr(
            "bucket", "line_id", "line_id AS root"
        ),
        "root",
        roots,
    )
    groups_by_bucket = member_roots.groupBy("bucket", "root").count().groupBy("bucket")
    multi_group_buckets = groups_by_bucket.agg(
        expr("max((count, root)).root AS main"), count("*").alias("groups")
    ).filter("groups > 1")
    candidates = materialize(
        lookup_join(member_roots, multi_group_buckets, "bucket", "inner")
    )
    candidates = materialize(
        candidates.join(
            similarity.parities(lines.join(candidates, "line_id", "left_semi")),
            "line_id",
        )
    )

    other_columns = (
        f"{name} AS other_{name}"
        for name in ("line_id", "root", "size", *PARITY_COLUMNS)
    )
    hamming_distance = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in PARITY_COLUMNS
    )
    max_distance = f"ceil({(1 - similarity.threshold) / (1 + similarity.threshold)}D * (size + other_size))"
    return (
        lookup_join(
            candidates,
            candidates.filter("root != main").selectExpr("bucket", *other_columns),
            "bucket",
            "inner",
        )
        .filter(
            f"(root = main OR root < other_root) AND {hamming_distance} <= {max_distance}"
        )
        .selectExpr(
            "least(line_id, other_line_id) AS source",
            "greatest(line_id, other_line_id) AS target",
        )
    )


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the distinct pairs whose Jaccard similarity meets the threshold."""
    pairs = pairs.distinct()
    for side in ("source", "target"):
        pairs = lookup_join(
            pairs,
            lines.selectExpr(f"line_id AS {side}", f"line AS {side}_line"),
            side,
            "inner",
        )
    return similarity.links(pairs)
