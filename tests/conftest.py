"""Shared fixtures: a single SparkSession and small edge-case input tables."""

import pytest

from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import as_if_large, create_local_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session(tmp_path_factory.mktemp("checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def large_spark(spark):
    with as_if_large(spark) as session:
        yield session


@pytest.fixture(scope="session")
def odd_rows():
    return EdgeCaseTableGenerator().all()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory, spark, odd_rows):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows)
