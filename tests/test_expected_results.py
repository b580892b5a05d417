"""Check every query that can be expressed in SQL against its reference SQL.

Each query runs on the supplied datasets, and on edge-case data in a session with automatic broadcast joins
disabled, so that joins use the same strategy they would use at scale.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_matches_sql

PACKAGES = ["operators", "plans", "sources", "reports", "quality", "mining"]
MODULES = [
    *(f"docketry.{package}.queries" for package in PACKAGES),
    "docketry.reports.questions",
]
# These queries read PDFs, return approximate results or have no fixed output format. They are tested elsewhere.
QUERIES_WITHOUT_SQL = {
    "advisor_revenue_from_files",
    "approx_frequent_parts",
    "approx_line_value_percentiles",
    "approx_orders_by_operation",
    "approx_vehicle_counts",
    "complaint_themes",
    "extract_records",
    "parse_documents",
    "parse_pdf_documents",
    "unreadable_uploads",
}


def get_queries_with_sql():
    """Yield each public query not in QUERIES_WITHOUT_SQL with its required SQL, looked up by uppercased name."""
    for module in map(import_module, MODULES):
        sql_module = import_module(f"{module.__package__}.expected_sql")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if (
                query.__module__ == module.__name__
                and not name.startswith("_")
                and name not in QUERIES_WITHOUT_SQL
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir):
    """Map selected test names to comparison futures. They run concurrently because each leaves most cores idle."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = {
        "supplied": (spark, data_dir),
        "awkward": (no_broadcast_session, awkward_dir),
    }

    def compare(query, sql, data):
        session, folder = inputs[data]
        assert_matches_sql(query(session, folder), sql, folder)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            test.name: pool.submit(compare, **test.callspec.params)
            for test in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["supplied", "awkward"])
@pytest.mark.parametrize(("query", "sql"), list(get_queries_with_sql()))
def test_query_matches_reference_sql(request, comparisons, query, sql, data):
    comparisons[request.node.name].result()
