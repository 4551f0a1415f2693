"""Test natural-language questions and searches against hand-computed answers and saved criteria.

The questions in this module are synthetic test data.
"""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from ledgermill.operators import questions
from ledgermill.plans import searches
from ledgermill.queries.catalog import build_sql
from ledgermill.queries.search import answer_expense_questions
from tests.awkward_tables import make_ledger_entry
from tests.support import make_df, collect_rows, run_sql, read_table_rows, tuples

TODAY = date(2025, 5, 20)
QUESTION_SCHEMA = (
    "question_id bigint, account_id bigint, question string, asked_on date"
)


def make_questions_df(spark, texts):
    return make_df(
        spark,
        QUESTION_SCHEMA,
        [(question_id, 1, text, TODAY) for question_id, text in enumerate(texts)],
    )


@pytest.fixture
def ledger(spark):
    mart_fields = {"category": "GROCERY", "description": "UPI/P2M/1/FRESH MART"}
    rows = [
        make_ledger_entry(1, "2024-01-15", 100, **mart_fields),
        make_ledger_entry(2, "2024-03-31", 200, **mart_fields),
        make_ledger_entry(3, "2024-04-10", 900, category="GROCERY"),
        make_ledger_entry(4, "2024-06-28", 100, 5000, category="SALARY"),
        make_ledger_entry(5, "2025-01-31", 10, **mart_fields),
        make_ledger_entry(6, "2025-02-03", 20, category="GROCERY"),
        make_ledger_entry(7, "2025-03-31", 40, category="GROCERY"),
        make_ledger_entry(8, "2025-05-01", 7, description="FLAT RENT"),
        make_ledger_entry(9, "2025-05-02", 7, 3),
        make_ledger_entry(10, "2025-05-03", 50, description="POS 18% FUEL"),
        make_ledger_entry(11, "2025-05-02", 999, account_id=2),
    ]
    return make_df(spark, "ledger_entries", rows)


def test_parses_date_ranges(spark):
    expected = {
        "Show my grocery spendings of April 2025": "2025-04-01..2025-04-30",
        "How much went on groceries last month?": "2025-04-01..2025-04-30",
        "Find the payments of April 1st": "2025-04-01..2025-04-01",
        "Sum of expenses in June": "2024-06-01..2024-06-30",
        "Total in May": "2025-05-01..2025-05-31",
        "rent between Nov 2023 and 3 Feb, 2024": "2023-11-01..2024-02-03",
        "loans in 2024, at least ₹2,000": "2024-01-01..2024-12-31",
        "from ₹2024.5 up, ever": "..",
        "at least 5 up to 15 July 2025": "..2025-07-15",
        "the six months to February 2024": "2023-09-01..2024-02-29",
        "since the end of March 2025": "2025-04-01..",
        "since the end of April 2025": "2025-05-01..",
        "back through March 2025": "2025-03-01..",
        "after December 2024": "2025-01-01..",
        "Food_Delivery in the last 3 months": "2025-02-21..2025-05-20",
        "before 2025": "..2024-12-31",
        "rent this year": "2025-01-01..2025-05-20",
        "rent last year": "2024-01-01..2024-12-31",
        "List anything lately": "2025-04-21..2025-05-20",
        "Total from November to February 2025": "2024-11-01..2025-02-28",
        "Total from November 2023 to February": "2023-11-01..2024-02-29",
        "List anything on 3 and 9 May 2024": "2024-05-03..2024-05-03 2024-05-09..2024-05-09",
        "List anything from May 3 to 9": "2025-05-03..2025-05-09",
        "Total from May 1850 to June 2150": "1850-05-01..2150-06-30",
        f"Total in {' and '.join(map(str, range(1700, 2200)))}": " ".join(
            f"{year}-01-01..{year}-12-31" for year in range(1700, 2200)
        ),
    }

    def format_date_ranges(row):
        return row.doubt or " ".join(
            f"{start or ''}..{end or ''}" for start, end in row.spans
        )

    parsed_rows = questions.parse_questions(
        make_questions_df(spark, expected)
    ).collect()
    assert {row.question: format_date_ranges(row) for row in parsed_rows} == expected
    assert {row.min_amount for row in parsed_rows} == {None, 2000, Decimal("2024.5"), 5}


def test_invalid_questions_are_rejected_with_reasons(spark):
    expected = {
        "total grocery in the last months": "Please say how many months.",
        "total except rent in 2024": 'I did not understand "except rent".',
        "Total rent and salary ever": 'I did not understand "rent and salary".',
        "Total grocery last week": 'I did not understand "grocery last week".',
        "List rent ever, in euros": 'I did not understand "rent ever, in euros".',
        "hello": 'I did not understand "hello".',
        "Total groceries over 500 in 2024": 'I did not understand "groceries over 500".',
        "Total spending at Fresh Mart ever": 'I did not understand "spending at fresh mart".',
        "List largest payments in 2024": 'I did not understand "largest payments".',
        "Total weekend spending ever, on weekdays": "Please give each kind of condition only once.",
        "Total paid to Fresh Mart in April": "Please name the period before the recipient.",
        "List rent ever, on weekends, on weekdays": "Please give each kind of condition only once.",
        "on 31 June 2025": "There is no such day.",
        "from May 2025 to April 2025": "The period ends before it begins.",
        f"at least {'9' * 30}": "There is no such amount.",
        "average monthly rent ever": "Please name the months to average.",
        None: "There is no question to answer.",
    }
    parsed_df = questions.parse_questions(make_questions_df(spark, expected))
    assert dict(parsed_df.select("question", "doubt").collect()) == expected


def test_merchant_names_are_parsed_as_literal_keywords(spark):
    merchants = (
        "Food By Nature",
        "Day To Day Mart",
        "Day By Day Mart",
        "May Flower Cafe",
        "Studio 2000",
        "The Body Shop",
        "Rent A Car",
        "Card Gallery",
        "Lal And Sons",
        "Income Tax",
    )
    parsed_df = questions.parse_questions(
        make_questions_df(spark, (f"List {name} in 2024, by day" for name in merchants))
    )
    actual = tuples(
        parsed_df, "question_id", "keyword", "doubt", "category", "payment_method"
    )
    assert actual == [
        (question_id, name.upper(), None, None, None)
        for question_id, name in enumerate(merchants)
    ]


def test_answers_match_expected_totals_and_text(spark, ledger, rules, warehouse):
    expected_totals = {
        "Total grocery from January to March 2024": (2, 300),
        "Total grocery in April last year": (1, 900),
        "Total grocery in January 2025 and March 2025": (2, 50),
        "get record for may 1 and 2 2025": (2, 14),
        "Total UPI payments in 2024": (2, 300),
        "Total spent on weekends": (2, 250),
        "Add up anything ever, paid to fresh mart, the 2 smallest": (2, 110),
        "Add up anything ever, paid by card payment": (1, 50),
        "Add up anything ever, recurring only": (1, 7),
        "Add up anything in 2025, credits only": (1, 3),
        "Add up anything ever, medium amounts, from ₹200 up": (2, 1100),
        "total for 18% lately": (1, 50),
        "Total spending on groceries in 2024 by payment method": (3, 1200),
        "Total debits in 2024": (4, 1300),
        "Total income in 2024": (1, 5000),
        "Total card payments in 2025": (1, 50),
        "Total weekend spending": (2, 250),
        "Total recurring payments": (1, 7),
        "Total weekend UPI grocery spending in 2024": (1, 200),
        "Total groceries ever, at least 20, up to ₹100": (3, 160),
    }
    expected_texts = {
        "How much salary did I get in 2024?": "You received ₹5,000.00 in 1 transaction for salary "
        "from 2024-01-01 up to 2024-12-31, ₹5,000.00 each on average.",
        "average monthly grocery spending in 2024": "You spent ₹1,200.00 in 3 transactions for "
        "grocery from 2024-01-01 up to 2024-12-31, ₹100.00 a month on average.",
        "Add up anything since March, money in as well, by month": "You moved ₹107.00 in 4 "
        "transactions from 2025-03-01, ₹26.75 each on average.",
        "rent this year": "No transactions found for rent from 2025-01-01 up to 2025-05-20.",
    }
    questions_df = make_questions_df(spark, expected_totals | expected_texts)
    answers_df = searches.answer_questions(
        questions_df, ledger, rules.settings, warehouse, TODAY
    )
    answers = {row.question: row for row in answers_df.collect()}
    for question, expected in expected_totals.items():
        assert (
            answers[question].transaction_count,
            answers[question].total_amount,
        ) == expected
    assert {
        question: answers[question].answer for question in expected_texts
    } == expected_texts
    assert tuples(answers_df.where("group_field IS NOT NULL"), "group_answer") == [
        ("2025-03: ₹40.00 in 1 transaction",),
        ("2025-05: ₹67.00 in 3 transactions",),
        ("OTHER: ₹900.00 in 1 transaction",),
        ("UPI: ₹300.00 in 2 transactions",),
    ]
    listings_df = warehouse.result("question_listings")
    assert tuples(listings_df, "question_id", "rank_no", "txn_id") == [
        (3, 1, 8),
        (3, 2, 9),
    ]


def test_structured_searches_rank_matches_and_reject_unknown_sort_order(
    spark, ledger, rules, warehouse
):
    schema = """question_id bigint, account_id bigint, sort_order string, row_limit int,
        is_credit boolean, spans array<struct<first: date, last: date>>"""
    overlapping_spans = [(date(2025, 5, 2), None), (date(2025, 5, 1), date(2025, 5, 2))]
    search_rows = [
        (1, 1, "largest", 3, None, None),
        (2, 1, "smallest", 2, False, None),
        (3, 1, "latest", None, None, overlapping_spans),
        (4, 1, "best", 1, None, None),
    ]
    result_df = searches.run_searches(
        make_df(spark, schema, search_rows), ledger, rules.settings, warehouse
    )
    ranked = [
        (key, txn_id)
        for key, _, txn_id in tuples(result_df, "question_id", "rank_no", "txn_id")
    ]
    assert ranked == [(1, 3), (1, 2), (1, 1), (2, 8), (2, 5), (3, 10), (3, 9), (3, 8)]
    rejected_df = warehouse.result("refused_searches")
    assert tuples(rejected_df, "question_id", "doubt") == [
        (4, "There is no such order.")
    ]


def test_parsed_questions_match_saved_criteria_counts(spark, shared_dir):
    matches = run_sql(build_sql("request_matches"), shared_dir)
    expected = Counter(row["request_id"] for row in matches)
    answers = collect_rows(
        answer_expense_questions(spark, shared_dir).dropDuplicates(["request_id"])
    )
    assert len(answers) == len(read_table_rows(shared_dir, "search_requests"))
    evaluated = [
        row for row in answers if row["question"] and row["request_id"] in expected
    ]
    parsed = [row for row in evaluated if row["status"] != "not_understood"]
    assert len(parsed) > 0.95 * len(evaluated)
    # Exclude known differences: saved criteria start "since the end of" ranges on the 31st
    # and always apply minimum amounts to the debit column.
    comparable = [
        row
        for row in parsed
        if "since the end" not in row["question"].lower()
        and (row["measure_name"] == "debit" or "₹" not in row["question"])
    ]
    assert len(comparable) > 0.8 * len(parsed)
    assert all(
        row["transaction_count"] == expected[row["request_id"]] for row in comparable
    )
