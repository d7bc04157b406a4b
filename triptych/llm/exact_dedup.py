"""Sort-based exact deduplication on the full text.

Rows are range-partitioned on sampled boundaries, Spark's external sort makes identical texts adjacent, and each row
is compared in full with the previous one. The sort key ends with the document id, so a large duplicate group is spread
across several partitions; the few runs that touch a boundary are merged afterwards, again on their full text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    get,
    lag,
    lit,
    pmod,
    row_number,
    split,
    when,
    xxhash64,
)

from triptych.llm.documents import collapse_whitespace
from triptych.operators.joins import lookup_join
from triptych.sources.scratch import materialize

SAMPLES_PER_RANGE = 20

# Texts sort by prefix, then digest, then full content, so range boundaries have a fixed size.
_LEADING_BYTES = 16
_ID_DIGITS = 16


def exact_duplicates(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space; nothing is
    trimmed, and null is treated as empty. Exactly one row per group is ``kept``, even among identical rows: the one
    with the smallest id, nulls last. Texts of any length are compared in full, other columns are ignored, and empty
    input produces empty output. ``ranges`` defaults to the session's shuffle partitions and does not affect the result.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = materialize(
        _find_duplicate_runs(
            _assign_range(
                _with_sort_keys(docs), _sample_range_boundaries(docs, ranges)
            ),
            ranges,
        )
    )
    text_window = Window.partitionBy("cut_text")
    merged_runs = runs.filter("cut_text IS NOT NULL").select(
        "range",
        "run",
        F.min("keep_id").over(text_window).alias("whole_keep_id"),
        F.sum("group_size").over(text_window).alias("whole_size"),
        (
            row_number().over(text_window.orderBy(asc_nulls_last("keep_id"), "range"))
            == 1
        ).alias("leads"),
    )
    return lookup_join(runs, merged_runs, ["range", "run"]).selectExpr(
        "doc_id",
        "nvl(whole_keep_id, keep_id) AS keep_id",
        "nvl(whole_size, group_size) AS group_size",
        "opens_run AND nvl(leads, true) AS kept",
        "text_sha256",
    )


def _with_sort_keys(docs: DataFrame) -> DataFrame:
    """Normalize the text and add two sort keys: ``place``, shared by duplicates, and ``key``, which appends the id."""
    normalized = docs.select(
        "doc_id",
        collapse_whitespace(coalesce("text", lit(""))).cast("binary").alias("content"),
    )
    prefix_expr = (
        f"rpad(hex(substring(content, 1, {_LEADING_BYTES})), {2 * _LEADING_BYTES}, '0')"
    )
    with_text_key = normalized.selectExpr(
        "*", f"concat({prefix_expr}, sha2(content, 256)) AS place"
    )
    return with_text_key.selectExpr(
        "*", f"concat(place, lpad(hex(nvl(doc_id, -1)), {_ID_DIGITS}, '0')) AS key"
    )


def _sample_range_boundaries(docs: DataFrame, ranges: int) -> list[str]:
    """Return up to ``ranges - 1`` boundary keys that split a deterministic sample into equal-sized ranges."""
    sample_size = SAMPLES_PER_RANGE * ranges
    sampled_docs = docs.filter(
        pmod(xxhash64("doc_id"), max(1, docs.count() // sample_size)) == 0
    )
    sampled_keys = (
        _with_sort_keys(sampled_docs)
        .select("key")
        .orderBy(xxhash64("key"))
        .limit(2 * sample_size)
    )
    keys = sorted(row.key for row in sampled_keys.collect())
    return sorted(
        {keys[len(keys) * range_id // ranges] for range_id in range(1, ranges) if keys}
    )


def _assign_range(keyed_docs: DataFrame, boundaries: list[str]) -> DataFrame:
    """Add each row's ``range`` by binary search, and an ``is_cut`` flag if its duplicate group may span ranges."""
    # Keys are hexadecimal, so the two sentinel bounds sort before and after all of them.
    bounds = split(lit(",".join(["", *boundaries, "~"])), ",")
    steps = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length() + 1))])

    def advance_index(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step) <= col("key"), index + step).otherwise(
            index
        )

    docs_with_range = keyed_docs.withColumn(
        "range", aggregate(steps, lit(0), advance_index)
    )
    at_lower_bound, at_upper_bound = (
        get(bounds, col("range") + offset).startswith(col("place")) for offset in (0, 1)
    )
    return docs_with_range.select(
        "range",
        "place",
        "content",
        "doc_id",
        (at_lower_bound | at_upper_bound).alias("is_cut"),
    )


def _find_duplicate_runs(docs_with_range: DataFrame, ranges: int) -> DataFrame:
    """Sort each range and label its runs of duplicates. Only the first row of a run on a boundary retains its text."""
    range_window = Window.partitionBy("range").orderBy(
        "place", "content", asc_nulls_last("doc_id")
    )
    run_window = Window.partitionBy("range", "run")
    return (
        docs_with_range.repartitionById(ranges, "range")
        .withColumn(
            "opens_run", ~lag("content").over(range_window).eqNullSafe(col("content"))
        )
        .withColumn(
            "run",
            count_if("opens_run").over(
                range_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .selectExpr(
            "range",
            "run",
            "doc_id",
            "opens_run",
            "right(place, 64) AS text_sha256",
            "IF(opens_run AND is_cut, content, NULL) AS cut_text",
        )
        .withColumns(
            {
                "keep_id": F.min("doc_id").over(run_window),
                "group_size": count("*").over(run_window),
            }
        )
    )
