"""Shared fixtures: a local Spark session, and the sample and edge-case datasets that every built-in job runs on."""

import os

import pytest

from factmill import get_session
from tests.odd_tables import write_edge_case_tables
from tests.support import InputTables


@pytest.fixture(scope="session")
def spark():
    session = get_session("factmill-tests", local_cores=4)
    session.sparkContext.setLogLevel("OFF")
    # Use a non-UTC zone to verify that days and hours are computed in UTC regardless of the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def sample():
    return InputTables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(data_dir)
    return InputTables(str(data_dir))


@pytest.fixture(params=["sample", "odd"])
def data(request):
    return request.getfixturevalue(request.param)
