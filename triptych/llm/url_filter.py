"""Classify URLs with explicit rules, falling back to trust and distrust scores propagated over the host link graph.

Trust is personalized PageRank from trusted hosts along outgoing links (TrustRank; Gyongyi, Garcia-Molina and Pedersen,
2004). Distrust propagates backwards from blocked hosts to the hosts that link to them (Anti-TrustRank; Krishnan and
Raj, 2006). Only DataFrame functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    translate,
    when,
)

from triptych.operators.joins import lookup_join, union_all
from triptych.sources.scratch import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"

_HREF_HOST_PATTERN = (
    r"""<[aA]\s(?:[^<>]*?\s)?(?i:href)\s*=\s*["']?\s*(?i:https?:)?//([^/?#\s"'<>]+)"""
)


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings. Each seed starts with unit mass, and each step propagates the fraction ``damping``.

    Iteration stops once every host receives less than ``tolerance`` in a step. A host is blocked if its distrust is
    at least ``min_distrust`` and exceeds its trust. Scores are relative to the mass of one seed, so they do not shrink
    as the graph grows.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.01


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = (),
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, trust, distrust)`` for each ``(page_id, url, html)`` row.

    A rule ``(host, path, verdict)`` matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest matching rule applies; ties go to the longer host, then to ``block``. Unmatched pages get the verdict of
    their host. Seeds are the hosts whose root path matches a rule; hosts are also seeded as blocked if their name,
    split on dots and hyphens, contains one of ``blocked_words``.

    A null URL or one without ``://`` has an empty host and path, and is allowed. Null HTML has no links, and HTML is
    never truncated. Rules with a null field are skipped. Duplicate rows and null ids are classified like any other
    row, extra columns are ignored, and empty input produces empty output.
    """
    parsed_pages = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path"), "html"
    )
    with scratch_scope(pages.sparkSession) as persist_result:
        links = materialize(extract_host_links(parsed_pages))
        hostnames = (
            parsed_pages.select("host")
            .union(links.select("target"))
            .filter("host != ''")
            .distinct()
        )
        hosts = materialize(_with_rules(hostnames, rules))
        scores = compute_host_scores(
            links, _select_seed_hosts(hosts, blocked_words), config
        )
        scored_hosts = persist_result(hosts.join(scores, "host", "left"))

    joined = lookup_join(parsed_pages.drop("html"), scored_hosts, "host").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (col("distrust") >= config.min_distrust) & (
        col("distrust") > col("trust")
    )
    return joined.withColumn("fit", _first_matching_rule(col("path"))).select(
        "page_id",
        "host",
        "path",
        concat("fit.host", "fit.path").alias("rule"),
        coalesce("fit.verdict", when(is_distrusted, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        "trust",
        "distrust",
    )


def url_host(url_column: str) -> Column:
    """Extract the host, from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased."""
    return _lower_ascii(
        coalesce(regexp_extract(url_column, "://([^/?#]*)", 1), lit(""))
    )


def url_path(url_column: str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return coalesce(regexp_extract(url_column, "://[^/?#]*([^?#]*)", 1), lit(""))


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct ``(source, target)`` links from a page's ``host`` to other hosts in its ``html`` anchor tags."""
    targets = explode(
        array_distinct(regexp_extract_all("html", lit(_HREF_HOST_PATTERN), 1))
    )
    links = pages.select(col("host").alias("source"), targets.alias("target"))
    return (
        links.withColumn("target", _lower_ascii(col("target")))
        .filter("source NOT IN ('', target)")
        .distinct()
    )


def compute_host_scores(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Return ``(host, trust, distrust)`` for hosts reachable from the ``(host, verdict)`` seeds via distinct ``links``.

    Mass at dangling hosts is not redistributed, which differs from restarting at the seeds only by a common factor.
    """
    if not (0 <= config.damping < 1 and config.tolerance > 0):
        raise ValueError(
            "the walk ends only with a damping below 1 and a tolerance above 0"
        )
    transitions = links.selectExpr(
        f"stack(2, '{ALLOW}', source, target, '{BLOCK}', target, source) AS (verdict, host, next)"
    )
    join_keys = ["verdict", "host"]
    weights = transitions.groupBy(*join_keys).agg(
        (config.damping / count("*")).alias("share")
    )
    transitions = materialize(lookup_join(transitions, weights, join_keys, "inner"))

    mass_by_step = [
        materialize(seeds.select(*join_keys).distinct().withColumn("mass", lit(1.0)))
    ]
    while not mass_by_step[-1].filter(col("mass") >= config.tolerance).isEmpty():
        contributions = lookup_join(
            transitions, mass_by_step[-1], join_keys, "inner"
        ).groupBy("verdict", col("next").alias("host"))
        mass_by_step.append(
            materialize(contributions.agg(expr("sum(mass * share) AS mass")))
        )

    retained_mass = union_all(mass_by_step).withColumn(
        "mass", col("mass") * (1 - config.damping)
    )
    return retained_mass.groupBy("host").agg(
        expr(f"sum(IF(verdict = '{ALLOW}', mass, 0)) AS trust"),
        expr(f"sum(IF(verdict = '{BLOCK}', mass, 0)) AS distrust"),
    )


def _with_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``rules`` for each host and its parent domains, in descending order of precedence."""
    rules = (
        rules.select(_lower_ascii(col("host")).alias("host"), "path", "verdict")
        .dropna()
        .distinct()
    )
    max_depth = rules.selectExpr(r"max(size(split(host, '\\.')))").first()[0] or 1
    ranked_rules = rules.selectExpr(
        "host AS domain",
        "struct(length(host || path) AS size, length(host) AS reach, verdict, host, path) AS rule",
    )
    domains_expr = f"explode(array_distinct(transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n)))) AS domain"
    host_rules = lookup_join(
        hosts.selectExpr("host", domains_expr), ranked_rules, "domain"
    )
    return host_rules.groupBy("host").agg(
        sort_array(collect_list("rule"), asc=False).alias("rules")
    )


def _first_matching_rule(path: Column) -> Column:
    return get(F.filter("rules", lambda rule: path.startswith(rule["path"])), 0)


def _select_seed_hosts(hosts: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    has_blocked_word = arrays_overlap(
        split("host", "[.-]"), lit(list(blocked_words)).cast("array<string>")
    )
    verdict = when(has_blocked_word, BLOCK).otherwise(
        _first_matching_rule(lit("/"))["verdict"]
    )
    return hosts.select("host", verdict.alias("verdict")).dropna()


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
