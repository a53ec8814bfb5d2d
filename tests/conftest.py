"""Fixtures shared by all tests."""

import pytest

from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import data_dir, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def stored_tables():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(folder)
    return str(folder)


@pytest.fixture(params=["stored_tables", "odd_tables"])
def filled_tables(request):
    """Parametrize over the data folders with non-empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["stored_tables", "odd_tables", "empty_tables"])
def any_tables(request):
    """Parametrize over all data folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
