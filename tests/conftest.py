"""Fixtures shared by all tests."""

import os
from functools import partial

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_sources
from tests.support.session import create_local_session


def _sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to realistic sample tables with a few thousand orders."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the path to realistic sample tables with enough orders to evaluate a model."""
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sources(spark, tmp_path):
    """Return a function that writes the given rows to a source directory and returns its path."""
    return partial(write_sources, tmp_path / "sources")
