"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tallyfit.session import build_session
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import sample_dir, write_tables


def pytest_configure():
    if not os.environ.get("TEST_DATA_DIR"):
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark():
    session = build_session("tallyfit-tests", local_cores=8, memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    return sample_dir()


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)
