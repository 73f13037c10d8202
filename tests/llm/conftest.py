"""Fixtures for the corpus tests."""

import pytest

from lotledger.llm.corpus import read_table
from tests.llm.corpora import make_edge_case_corpus


@pytest.fixture(scope="session")
def documents(spark, usual_dir):
    return read_table(spark, usual_dir, "documents")


@pytest.fixture(scope="session")
def odd(spark):
    return make_edge_case_corpus(spark)


@pytest.fixture(scope="session")
def nothing(spark):
    return make_edge_case_corpus(spark, [])


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Reduce shuffle partitions, since indexes write one bucket file per partition."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("configure")({"spark.sql.shuffle.partitions": "3"})
