"""Ledger search queries: fixed examples, plus all users' saved requests and questions."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions import classify
from ledgermill.operators import enrich, requests, search, summaries
from ledgermill.plans import searches
from ledgermill.relational import union_by_name
from ledgermill.rules import Settings
from ledgermill.sources.config import load_settings
from ledgermill.sources.tables import read_ledger, read_table
from ledgermill.sources.warehouse import Warehouse

_LISTING_COLUMNS = (
    "txn_id",
    "account_id",
    "txn_date",
    "description",
    "debit",
    "credit",
    "category",
)

_FIELD_SEARCHES = {
    "april_first": {"txn_date": date(2025, 4, 1)},
    "april_grocery": {
        "month_year": "2025-04",
        "category": "GROCERY",
        "counterparty.send_to": "MERCHANT",
    },
}
_RECIPIENTS = ("café zulmira", "KIRVANO mart", "d'vello basket")


def find_by_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions on April 1, 2025, and that month's grocery payments to merchants."""
    personal_keywords = load_settings(spark, data_dir).personal_keywords
    ledger = read_ledger(spark, data_dir).withColumns(enrich.calendar_columns())
    enriched = enrich.with_counterparty(ledger, personal_keywords)
    results = (
        search.find_equal(enriched, filters).select(
            F.lit(name).alias("search_name"), *_LISTING_COLUMNS
        )
        for name, filters in _FIELD_SEARCHES.items()
    )
    return union_by_name(*results)


def find_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find debits between 1,000 and 10,000 in the first half of 2025."""
    matches = search.find_in_range(
        read_ledger(spark, data_dir),
        "2025-01-01",
        "2025-06-31",
        Decimal(1_000),
        Decimal(10_000),
    )
    return matches.select(*_LISTING_COLUMNS)


def find_case_insensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find UPI payments to three recipients, using case-insensitive, accent-sensitive matching."""
    payments = enrich.parse_upi_lines(read_ledger(spark, data_dir))
    matches = search.find_ignoring_case(payments, "recipient_name", _RECIPIENTS)
    name_columns = ("search_name", "recipient_name")
    return matches.select(
        "txn_id", "account_id", *name_columns, "txn_date", "debit", "credit"
    )


def filtered_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's grocery spend for April 2025."""
    april_entries = search.find_in_range(
        read_ledger(spark, data_dir), "2025-04-01", "2025-04-30"
    )
    return summaries.totals(search.find_equal(april_entries, {"category": "GROCERY"}))


def grouped_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's totals and means by bank, by payment method and by amount range."""
    dimensions = {
        "bank_name": classify.bank_name("document_id", load_settings(spark, data_dir)),
        "payment_method": classify.payment_method(F.upper("description")),
        "amount_range": enrich.amount_columns()["amount_range"],
    }
    return summaries.compute_totals_by_field(read_ledger(spark, data_dir), dimensions)


def lookup_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with its category edit history as an array."""
    entries_with_edits = search.attach_related(
        read_ledger(spark, data_dir),
        read_table(spark, data_dir, "category_edits"),
        key="txn_id",
        name="edits",
        item=F.struct("edit_id", "new_category"),
        order=("edited_at", "edit_id"),
    )
    edit_count = F.size("edits").alias("edit_count")
    return entries_with_edits.select(
        "txn_id", "account_id", "category", edit_count, "edits"
    )


def largest_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 100 transactions by turnover across all accounts."""
    top_transactions = search.find_largest_transactions(
        read_ledger(spark, data_dir), 100
    )
    ledger_columns = ("txn_id", "account_id", "txn_date", "description", "category")
    return top_transactions.select("rank_no", *ledger_columns, "turnover")


def run_find_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger rows matching each saved search."""
    return _answer_requests(spark, data_dir, requests.FIND)


def run_aggregate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the totals and averages for each saved aggregate request."""
    return _answer_requests(spark, data_dir, requests.AGGREGATE)


def break_down_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each saved search's results by each of 15 dimensions, such as bank and method."""
    saved_requests = read_table(spark, data_dir, "search_requests")
    return searches.break_down_requests(
        saved_requests, *_load_job_inputs(spark, data_dir)
    )


def run_ranked_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions for each listing question, applying its sort order and limit."""
    questions = read_table(spark, data_dir, "expense_questions")
    return searches.run_listing_questions(questions, *_load_job_inputs(spark, data_dir))


def answer_expense_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a text answer to each saved request's question, as of its account's latest entry."""
    saved_requests = read_table(spark, data_dir, "search_requests")
    questions = saved_requests.selectExpr(
        "request_id AS question_id", "account_id", "question"
    )
    answers = searches.answer_questions(questions, *_load_job_inputs(spark, data_dir))
    return answers.withColumnRenamed("question_id", "request_id")


def answer_timed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a text answer to each user question, as of the date it was asked."""
    questions = read_table(spark, data_dir, "expense_questions")
    return searches.answer_questions(questions, *_load_job_inputs(spark, data_dir))


def _load_job_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Settings, Warehouse]:
    return (
        read_ledger(spark, data_dir),
        load_settings(spark, data_dir),
        Warehouse.temporary(spark),
    )


def _answer_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    saved_requests = read_table(spark, data_dir, "search_requests")
    ledger = read_ledger(spark, data_dir)
    return searches.answer_requests(
        saved_requests, kind, ledger, Warehouse.temporary(spark)
    )
