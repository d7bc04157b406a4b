"""Data quality checks for dump rows that would silently distort the film reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from triptych.films.dumps import DUMPS
from triptych.functions.text import parse_int, parse_rating
from triptych.operators.joins import lookup_join, union_all
from triptych.sources.versions import publish

_TABLES_ALLOWING_DUPLICATES = ("title_akas", "title_principals")


def validate_dumps(dumps: Mapping[str, DataFrame], quarantine_path: str) -> DataFrame:
    """Quarantine unparseable numbers, orphaned foreign keys and duplicates, and count checked and failed rows per rule.

    ``dumps`` maps the six table names to their dumps. One row per rule and distinct failing record is written to
    ``quarantine_path``, with ``rule``, ``table_name``, the ``record`` as JSON, and its ``failed_rows`` count.
    """
    rules = _build_validation_rules()
    failures = publish(
        union_all(
            [
                _find_failed_records(dumps, name, checks)
                for name, checks in rules.items()
            ]
        ),
        quarantine_path,
    )
    checked_counts = union_all(
        [
            dumps[name]
            .agg(count("*").alias("checked_rows"))
            .withColumn("rule", explode(lit(list(checks))))
            for name, checks in rules.items()
        ]
    )
    counts = checked_counts.unionByName(
        failures.select("rule", "failed_rows"), allowMissingColumns=True
    ).fillna(0)
    return counts.groupBy("rule").agg(
        *(F.sum(name).alias(name) for name in ("checked_rows", "failed_rows"))
    )


def _build_validation_rules() -> dict[str, dict[str, Column]]:
    """Return expressions, keyed by table and rule, that count how many of a record's ``copies`` fail."""
    copies = col("copies")

    def count_parse_failures(column_name: str, parsed_value: Column) -> Column:
        return when(col(column_name).isNotNull() & parsed_value.isNull(), copies)

    missing_title_count = when(col("title_known").isNull(), copies)
    return {
        "title_ratings": {
            "rating_unreadable": count_parse_failures(
                "averagerating", parse_rating("averagerating")
            ),
            "votes_unreadable": count_parse_failures("numvotes", parse_int("numvotes")),
            "rating_without_title": missing_title_count,
        },
        "title_crew": {"crew_without_title": missing_title_count},
        "title_akas": {
            "aka_without_title": missing_title_count,
            "aka_repeated": copies - 1,
        },
        "title_principals": {
            "ordering_unreadable": count_parse_failures(
                "ordering", parse_int("ordering")
            ),
            "credit_without_title": missing_title_count,
            "credit_without_person": when(col("person_known").isNull(), copies),
            "credit_repeated": copies - 1,
        },
    }


def _find_failed_records(
    dumps: Mapping[str, DataFrame], name: str, checks: Mapping[str, Column]
) -> DataFrame:
    dump, join_key = dumps[name], DUMPS[name].key
    if name in _TABLES_ALLOWING_DUPLICATES:
        records = dump.groupBy(*dump.columns).agg(count("*").alias("copies"))
    else:
        records = dump.selectExpr("*", "1L AS copies")
    records = lookup_join(
        records,
        dumps["title_basics"].selectExpr(
            f"tconst AS {join_key}", "true AS title_known"
        ),
        join_key,
    )
    if "nconst" in dump.columns:
        records = lookup_join(
            records,
            dumps["name_basics"].selectExpr("nconst", "true AS person_known"),
            "nconst",
        )

    rule_results = [
        struct(lit(rule).alias("rule"), failure_count.alias("failed_rows"))
        for rule, failure_count in checks.items()
    ]
    failed_records = records.select(*dump.columns, inline(array(*rule_results))).filter(
        "failed_rows > 0"
    )
    record_json = to_json(struct(*dump.columns)).alias("record")
    return failed_records.select(
        "rule", lit(name).alias("table_name"), record_json, "failed_rows"
    )
