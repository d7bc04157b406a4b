"""Check that operators documented as using only built-in DataFrame functions do so in every step's physical plan."""

import re

import pytest

from tests.llm.corpus import create_documents_df, replace_word, generate_text
from triptych.llm import queries
from triptych.llm.exact_dedup import exact_duplicates
from triptych.llm.line_dedup import remove_repeated_lines
from triptych.llm.url_filter import classify_urls
from triptych.sources import scratch


def judge_as_pages(docs):
    pages_df = docs.selectExpr(
        "doc_id AS page_id",
        "'http://' || doc_id || '/' AS url",
        "'<a href=//2>' AS html",
    )
    return classify_urls(
        pages_df, docs.selectExpr("'1' AS host", "'/' AS path", "'allow' AS verdict")
    )


@pytest.mark.parametrize(
    "operator", [exact_duplicates, remove_repeated_lines, judge_as_pages]
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch, operator):
    original_store, step_dfs = scratch._store, []

    def capture_and_store(path, df):
        step_dfs.append(df)
        return original_store(path, df)

    monkeypatch.setattr(scratch, "_store", capture_and_store)
    step_dfs.append(
        operator(
            create_documents_df(
                spark,
                [(1, generate_text(0, 60)), (2, replace_word(generate_text(0, 60), 9))],
            )
        )
    )
    plans = "\n".join(
        step_df._jdf.queryExecution().executedPlan().toString() for step_df in step_dfs
    )
    assert len(step_dfs) > 1 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plans
    )


def test_line_dedup_query_has_no_python_udfs(spark, tmp_path, stored_plans):
    create_documents_df(
        spark, [(1, generate_text(0, 60)), (2, replace_word(generate_text(0, 60), 9))]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    queries.deduplicated_lines(spark, str(tmp_path))
    assert stored_plans and not re.search(
        "Python|Pandas|Arrow", "\n".join(stored_plans)
    )


def test_line_dedup_encodes_lines_at_most_once_per_step(spark, stored_plans):
    remove_repeated_lines(
        create_documents_df(
            spark,
            [(1, generate_text(0, 60)), (2, replace_word(generate_text(0, 60), 9))],
        )
    )
    assert max(plan.count("UTF-32") for plan in stored_plans) == 1
