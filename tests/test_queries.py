"""Test catalog queries against their SQL or brute-force reference, and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgermill.queries.catalog import get_all_queries, has_sql, build_sql
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, run_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
QUERIES_WITH_BRUTE_FORCE = [name for name in QUERIES if hasattr(brute_force, name)]

# These queries have no single expected result; test_learning and test_report cover them.
QUERIES_TESTED_ELSEWHERE = {
    "approx_debit_quantiles",
    "approx_distinct_merchants",
    "suggest_categories",
    "forecast_monthly_spend",
    "segment_accounts",
    "spending_report",
    "spending_report_all_accounts",
}
LEDGER_NAMES = {"shared_dir": "household_book_dev", "awkward_dir": "my/book_dev"}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future of the result rows for each selected query and data directory.

    Small queries spend most of their time waiting, so they run concurrently.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    cases = [test.callspec.params for test in tests if hasattr(test, "callspec")]

    def run_query(name, data_dir):
        return collect_rows(QUERIES[name](spark, data_dir))

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward_dir", "shared_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(build_sql(name), request.getfixturevalue(tables))
    assert expected
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results, name, tables):
    rows = results[name, tables].result()
    if name == "keyword_rule_coverage":
        assert [(row["keyword"], row["match_count"]) for row in rows] == [("SALARY", 0)]
    else:
        assert rows == []


def check_and_strip_document_ids(log_rows):
    """Validate ``document_id`` and remove it from each row in place.

    Any ID is accepted as long as it is unique and starts with the stem of ``new_name``.
    """
    renamed_rows = [row for row in log_rows if row["new_name"]]
    assert all(
        row["document_id"].startswith(row["new_name"][:-4]) for row in renamed_rows
    )
    assert len({row.pop("document_id") for row in log_rows} - {None}) == len(
        renamed_rows
    )


def check_and_strip_saved_names(file_rows):
    """Validate ``saved_name`` and remove it from each row in place.

    Saved names must be unique per account and include every ``new_name``. On a name
    collision, the other files may take any unused name.
    """
    saved_names = {(row["account_id"], row.pop("saved_name")) for row in file_rows}
    assert len(saved_names) == len(file_rows)
    assert {(row["account_id"], row["new_name"]) for row in file_rows} <= saved_names
