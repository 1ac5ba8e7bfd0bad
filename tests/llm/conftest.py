"""Fixtures for the edge-case and empty inputs that every operator must handle."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import make_edge_case_documents


@pytest.fixture
def odd_docs(shuffling_spark: SparkSession) -> DataFrame:
    """Create edge-case documents in the session with auto-broadcast disabled."""
    return make_edge_case_documents(shuffling_spark)


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return make_edge_case_documents(spark).limit(0)
