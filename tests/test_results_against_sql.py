"""Tests that every query with reference SQL matches DuckDB's result for that SQL.

Each query is compared on the raw tables, then on a corrupted copy using the large-data code paths and a session time
zone far from UTC.
"""

import inspect
import pkgutil
from importlib import import_module

import pytest

from loadbay import plans, sources, streaming
from tests.support import (
    LOW_THRESHOLD_SETTINGS,
    assert_matches_sql,
    data_folder,
    side_by_side,
    get_reference_sql,
)

QUERIES = [
    pytest.param(function, id=name)
    for package in (plans, sources, streaming)
    for module_info in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    for name, function in inspect.getmembers(
        import_module(module_info.name), inspect.isfunction
    )
    if function.__module__ == module_info.name
    and "data_dir" in inspect.signature(function).parameters
    and get_reference_sql(function)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, rough_dir):
    low_threshold_session = spark.newSession()
    for key, value in {
        **LOW_THRESHOLD_SETTINGS,
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }.items():
        low_threshold_session.conf.set(key, value)
    cases = {
        "raw": (spark, data_folder("sf0.01")),
        "damaged": (low_threshold_session, rough_dir),
    }

    def compare_with_reference(query, tables):
        session, data_dir = cases[tables]
        assert_matches_sql(query(session, data_dir), get_reference_sql(query), data_dir)

    with side_by_side(request, compare_with_reference) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["raw", "damaged"])
@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(request, comparisons, query, tables):
    comparisons[request.node.name].result()
