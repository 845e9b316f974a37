import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from cumulus.session import build_session
    session = build_session("local[4]", shuffle_partitions=4, app_name="cumulus-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small():
    from tests.compare import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf_small):
    from tests.compare import duckdb_with_views
    return duckdb_with_views(sf_small)
