"""Validate account owners' saved requests and convert them to searches."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.text import first_match, is_full_match
from ledgermill.operators.pairing import range_join_rows
from ledgermill.operators.search import DATE_BOUND_PATTERN
from ledgermill.sources.layout import prefilter_by_accounts

FIND = "find"
AGGREGATE = "aggregate"
UNKNOWN_KIND = "unknown_kind"
GROUP_FIELDS = ("category", "month_year", "day_of_week")
MEASURES = ("debit", "turnover")


def validate_requests(
    requests: DataFrame, aggregate_kinds: Collection[str] = (AGGREGATE,)
) -> DataFrame:
    """Add a ``refusal`` column with the rejection reason, or null if the request is valid.

    The group field and measure are validated only for request kinds in ``aggregate_kinds``.
    """
    kind = F.col("request_kind")
    is_aggregate = kind.isin(*aggregate_kinds)
    rejection_rules = (
        (kind.isNull() | ~kind.isin(FIND, AGGREGATE), UNKNOWN_KIND),
        (
            ~is_full_match(F.col("criteria.date_from"), DATE_BOUND_PATTERN),
            "bad_date_from",
        ),
        (~is_full_match(F.col("criteria.date_to"), DATE_BOUND_PATTERN), "bad_date_to"),
        (
            is_aggregate & ~F.col("group_field").isin(*GROUP_FIELDS),
            "unknown_group_field",
        ),
        (is_aggregate & ~F.col("measure_name").isin(*MEASURES), "unknown_measure"),
    )
    return requests.withColumn("refusal", first_match(rejection_rules))


def filter_valid_requests(validated_requests: DataFrame, kind: str) -> DataFrame:
    """Return the requests of the given kind that passed validation."""
    return validated_requests.where(
        (F.col("request_kind") == kind) & F.isnull("refusal")
    )


def to_searches(requests: DataFrame) -> DataFrame:
    """Convert requests to the generic search schema used by ``criteria``."""
    request_columns = (
        "request_id AS question_id",
        "account_id",
        "group_field",
        "measure_name",
    )
    return requests.selectExpr(*request_columns, "criteria.*")


def find_results(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Join each request to the ledger rows that match all of its criteria.

    Date bounds do not have to be valid calendar dates.
    """
    txn_columns = (
        "txn_id",
        "account_id",
        "txn_date",
        "description",
        "debit",
        "credit",
        "category",
    )
    searches = requests.selectExpr(
        "request_id",
        "account_id",
        "criteria.min_debit",
        "try_cast(replace(criteria.date_from, '-') AS int) AS first_day",
        "try_cast(replace(criteria.date_to, '-') AS int) AS last_day",
        "criteria.category AS wanted_category",
    )
    joined = range_join_rows(
        searches, prefilter_by_accounts(ledger, requests).select(*txn_columns)
    )
    return joined.where("min_debit IS NULL OR debit >= min_debit").select(
        "request_id", *txn_columns
    )
