"""Fixtures for the corpus tests."""

import os

import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs():
    return [(7 * i % 19 - 3, text) for i, text in enumerate(make_edge_case_texts())]


@pytest.fixture(scope="session")
def odd_dir(spark, odd_docs, tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("corpus")
    with_conflicting_columns(create_documents_df(spark, odd_docs)).write.parquet(
        str(temp_dir / "documents.parquet")
    )
    return str(temp_dir)
