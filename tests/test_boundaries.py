"""Boundary-value tests for queries, using tiny ledgers and hand-computed expected results."""

from datetime import date, timedelta
from itertools import accumulate, count

import pytest

from ledgermill.queries.catalog import get_all_queries
from tests.awkward_tables import NOON, SETTINGS, make_ledger_entry, write
from tests.support import tuples

ID_COUNTER = count(100)


def make_ledger_row(
    day: str | int, debit: object = 0, credit: object = 0, **overrides
) -> dict:
    """Build a ledger row; an integer ``day`` is an offset in days from January 1, 2025."""
    day = str(date(2025, 1, 1) + timedelta(day)) if isinstance(day, int) else day
    return make_ledger_entry(next(ID_COUNTER), day, debit, credit, **overrides)


def make_merchant_fields(name: str) -> dict:
    return {"description": f"UPI/P2M/1/{name}"}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, rows, *columns, **tables):
        tables |= {"ledger_entries": rows, "app_settings": list(SETTINGS.items())}
        return tuples(
            get_all_queries()[query](spark, write(tmp_path, tables)), *columns
        )

    return run_query


def test_missing_row_causes_one_running_balance_mismatch(run):
    rows = [
        make_ledger_entry(1, debit=10, balance=90),
        make_ledger_entry(2, credit=5, balance=95),
        make_ledger_entry(4, debit=20, balance=45),
        make_ledger_entry(5, debit=45, balance=0),
        make_ledger_entry(9, debit=45, balance=0, row_no=5),
    ]
    assert run("reconcile_balances", rows) == [(1, "northbank_a", 4, 100, 0, 1, 4, -30)]


def test_coverage_gaps_span_year_end_and_are_computed_per_bank(run):
    rows = [
        make_ledger_row(day)
        for day in ("2024-10-31", "2024-11-01", "2025-02-01", "2025-04-30")
    ]
    rows.append(make_ledger_row("2025-03-01", document_id="westbank"))
    assert run("statement_coverage_gaps", rows) == [
        (1, "NORTH BANK", "2024-12", "2025-01", 2),
        (1, "NORTH BANK", "2025-03", "2025-03", 1),
    ]


def test_keyword_coverage_counts_matches_and_wins_separately(run):
    debit_by_description = {
        "QUICKBITE QUICKBITE": 1,
        "FRESH MART QUICKBITE": 2,
        "fresh mart": 4,
        "PAID EMI": 8,
    }
    rows = [
        make_ledger_row(0, debit, description=text)
        for text, debit in debit_by_description.items()
    ]
    columns = ("setting_name", "keyword", "match_count", "win_count", "won_debit")
    assert [row for row in run("keyword_rule_coverage", rows, *columns) if row[2]] == [
        ("FOOD_DELIVERY", "QUICKBITE", 2, 2, 3),
        ("GROCERY", "FRESH MART", 2, 1, 4),
        ("TRANSPORT", "QUICKBITE", 2, 0, 0),
    ]


def test_transfers_match_up_to_three_days_apart(run):
    rows = [
        make_ledger_row(0, 0, 700, account_id=2),
        make_ledger_row(0, 0, 1000, account_id=2, category="SALARY"),
    ]
    for reference_no, lag_days in enumerate((-1, 0, 3, 4), start=1):
        description = f"IMPS/MB/{reference_no:012d}"
        rows += [make_ledger_row(10, 100, description=description)]
        rows += [
            make_ledger_row(
                10 + lag_days,
                0,
                100,
                description=description,
                account_id=2,
                category="SALARY",
            )
        ]
    assert run("match_transfers", rows, "days_apart") == [(0,), (3,)]
    columns = ("earned_credit", "transferred_credit", "other_credit", "total_credit")
    assert run("income_sources", rows, *columns) == [(1200, 200, 700, 2100)]


def test_monthly_payment_interval_is_26_to_35_days(run):
    gaps_by_payee = {
        "EDGES": (26, 35, 26),
        "SHORT": (25, 30, 30),
        "LONG": (30, 30, 36),
        "THREE IN FOUR": (30, 30, 30, 90),
        "TOO FEW": (30, 0, 30),
    }
    rows = [
        make_ledger_row(day, 5, description=f"{payee} {day}")
        for payee, gaps in gaps_by_payee.items()
        for day in accumulate(gaps, initial=0)
    ]
    actual = run("detect_monthly_payments", rows, "payee_text", "payment_days")
    assert actual == [("EDGES", 4), ("THREE IN FOUR", 5)]


def test_unusual_debit_must_exceed_five_times_the_90_day_mean(run):
    cases = {
        1: (5, 90, "50.01"),
        2: (5, 91, 999),
        3: (5, 1, 50),
        4: (4, 1, 999),
        5: (5, 0, 999),
    }
    rows = []
    for account_id, (history_count, day, debit) in cases.items():
        rows += [
            make_ledger_row(0, 10, account_id=account_id) for _ in range(history_count)
        ]
        rows += [make_ledger_row(day, debit, account_id=account_id)]
    actual = run("unusual_debits", rows, "account_id", "history_count", "history_mean")
    assert actual == [(1, 5, 10)]


def test_leaderboard_reports_previous_rank_outside_top_n(run):
    rows = [
        make_ledger_row(0, 20 - i, **make_merchant_fields(f"S{i:02d}"))
        for i in range(12)
    ]
    rows += [
        make_ledger_row(40, 15, account_id=account_id, **make_merchant_fields("S11"))
        for account_id in (1, 2)
    ]
    rows += [make_ledger_row(40, 10, **make_merchant_fields("NEW"))]
    columns = (
        "month_year",
        "merchant_name",
        "account_count",
        "spend_share",
        "previous_rank",
    )
    actual = run("merchant_leaderboard", rows, *columns)
    assert actual[10:] == [
        ("2025-02", "New", 1, 25, None),
        ("2025-02", "S11", 2, 75, 12),
    ]


def test_uncategorized_merchant_breaks_label_ties_alphabetically(run):
    labels = ("RENT", "EDUCATION", "OTHER", "OTHER")
    rows = [
        make_ledger_row(0, 5, category=label, **make_merchant_fields("ODD"))
        for label in labels
    ]
    rows += [
        make_ledger_row(0, 1, **make_merchant_fields(name))
        for name in ("PLAIN", "FRESH MART", "")
    ]
    assert run("uncategorized_merchants", rows) == [
        ("Odd", 4, 1, 20, "EDUCATION", 1),
        ("Plain", 1, 1, 1, None, 0),
    ]


def test_change_of_exactly_ten_percent_is_stable(run):
    rows = []
    for account_id, last_debit in enumerate(("110", "110.01", "90", "89.99")):
        debits = enumerate((5000, 100, 1, last_debit))
        rows += [
            make_ledger_row(31 * month, debit, account_id=account_id)
            for month, debit in debits
        ]
    actual = run("banded_trend_direction", rows, "account_id", "trend_direction")
    assert actual == list(enumerate(("stable", "increasing", "stable", "decreasing")))


def test_search_ignores_case_but_not_accents_or_spaces(run):
    names = ("CAFÉ ZULMIRA", "Cafe Zulmira", "kirvano MART", "kirvano  mart")
    rows = [
        make_ledger_entry(txn_id, **make_merchant_fields(name))
        for txn_id, name in enumerate(names)
    ]
    actual = run("find_case_insensitive", rows, "txn_id", "search_name")
    assert actual == [(0, "café zulmira"), (2, "KIRVANO mart")]


def test_edits_are_deduplicated_and_sorted_by_time_then_id(run):
    later = NOON + timedelta(hours=1)
    edits = [
        (1, 1, "RENT", later),
        (3, 1, None, NOON),
        (2, 1, "x", NOON),
        (4, 99, "RENT", NOON),
    ]
    actual = run(
        "lookup_related",
        [make_ledger_entry(1), make_ledger_entry(2)],
        "txn_id",
        "edits",
        category_edits=edits * 2,
    )
    assert actual == [(1, [(2, "x"), (3, None), (1, "RENT")]), (2, [])]
