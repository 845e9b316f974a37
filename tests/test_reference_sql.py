"""Every job that has a reference SQL statement agrees with it on sf0.01."""

import pytest

from cumulus.plans import actors, devices, events, games, hosts, users, visitors
from cumulus.plans.sql import available, reference_sql
from tests.compare import assert_same

MODULES = [actors, games, events, devices, hosts, users, visitors]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, duck, sf_small, name):
    assert_same(job(name)(spark, sf_small), duck, reference_sql(name), name)


@pytest.fixture(scope="module")
def odd_dir():
    import os
    from tests.compare import data_dir
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no table copy with nulls and repeated keys beside the scale folders")
    return path


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    from tests.compare import duckdb_with_views
    assert_same(job(name)(spark, odd_dir), duckdb_with_views(odd_dir), reference_sql(name), name)
