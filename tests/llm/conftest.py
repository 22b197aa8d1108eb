"""Corpus fixtures shared across the operator tests."""

import pytest

from tests.llm.corpora import odd_corpus


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd_corpus") / "documents.parquet")
    odd_corpus(spark).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("doc_id = 404")


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    """Return the sample table as sorted ``(doc_id, text)`` pairs."""
    return sorted(
        map(
            tuple,
            spark.read.parquet(f"{sample_dir}/documents.parquet")
            .select("doc_id", "text")
            .collect(),
        )
    )
