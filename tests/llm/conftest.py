"""Fixtures for the corpus operators."""

import pytest

from freightflow.session import SHUFFLE_PARTITIONS_KEY, setting
from tests.llm.corpora import write_corpus


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions. Every step writes a file per partition, which dominates runtime on small inputs."""
    with setting(spark, SHUFFLE_PARTITIONS_KEY, "3"):
        yield


@pytest.fixture
def corpus_with(tmp_path_factory):
    """Return a factory that writes the given documents, labels and benchmark items to a new data directory."""
    return lambda entries, **tables: write_corpus(
        tmp_path_factory.mktemp("corpus"), entries, **tables
    )


@pytest.fixture(scope="session")
def sample(spark, small_dir):
    """Return sorted ``(doc_id, text, lang)`` tuples for the documents in the smallest sample dataset."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    return sorted(map(tuple, docs.select("doc_id", "text", "lang").collect()))
