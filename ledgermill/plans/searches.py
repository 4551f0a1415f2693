"""Batch jobs that answer all owners' saved requests, searches and questions in a single run."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.dates import SECONDS_PER_DAY
from ledgermill.keys import ACCOUNT_KEY
from ledgermill.operators import answers, criteria, enrich, questions, requests
from ledgermill.operators.pairing import nullify_unneeded_field, prefilter_rows
from ledgermill.operators.range_totals import compute_range_totals, compute_row_totals
from ledgermill.operators.ranking import rank_records
from ledgermill.operators.records import (
    has_expensive_fields,
    get_field_value,
    with_fields,
)
from ledgermill.relational import (
    sparse_join,
    skew_safe_join,
    union_by_name,
    ensure_min_parallelism,
)
from ledgermill.rules import Settings
from ledgermill.sources.layout import prefilter_by_accounts
from ledgermill.sources.scratch import Scratch
from ledgermill.sources.warehouse import Warehouse

# Group label for rows that have no value in the grouping field.
NO_VALUE = "(none)"
BREAKDOWN_FIELDS = (
    "category",
    "bank_name",
    "month_year",
    "quarter",
    "day_of_week",
    "is_weekend",
    "is_debit",
    "is_credit",
    "amount_range",
    "is_recurring",
    "payment_method",
    "details_source",
    "send_to",
    "recipient_name",
    "recipient_bank",
)

# Listings derive the payment method and recipient from the description, for returned rows only.
_LISTING_FIELDS = ("description",)
_LISTING_COLUMNS = (
    "question_id",
    "rank_no",
    "txn_id",
    "account_id",
    "txn_date",
    "description",
    "category",
    "amount",
    "payment_method",
    "recipient_name",
)
_METRIC_COLUMNS = ("account_id", "transaction_count", "total_amount", "average_amount")
_BREAKDOWN_COLUMNS = (
    "split AS field_name",
    "group_value AS field_value",
    *_METRIC_COLUMNS,
)


class _SearchRun:
    """A batch of validated searches and their accounts' records, with the fields they require."""

    def __init__(
        self,
        validated: DataFrame,
        ledger: DataFrame,
        settings: Settings,
        scratch: Scratch,
        group_fields: Sequence[str] = (),
        shown_fields: Sequence[str] = (),
    ):
        self.searches, fields, self._split_fields = criteria.prepare_searches(
            validated, group_fields
        )
        candidate_rows = prefilter_by_accounts(ledger, self.searches)
        if has_expensive_fields(fields):
            candidate_rows = prefilter_rows(
                criteria.explode_day_ranges(self.searches), candidate_rows
            )
        self._records = with_fields(
            candidate_rows, [*fields, *shown_fields], settings, scratch
        )
        self._reads_description = "description" in fields
        self._scratch = scratch

    def ranked(self, searches: DataFrame) -> DataFrame:
        return rank_records(searches, self._records, self._scratch)

    def totals(
        self, no_value: str = NO_VALUE, ranked: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate searches with a row limit from their ``ranked`` rows, others by prefix sums."""
        group_value = get_field_value(F.col("split"), self._split_fields, no_value)
        unlimited_searches = self.searches.where("row_limit IS NULL")
        records = self._records
        if self._reads_description:
            description_ranges = criteria.explode_day_ranges(
                criteria.filter_searches_using_field("description", unlimited_searches)
            )
            records = nullify_unneeded_field(description_ranges, records, "description")
        totals = compute_range_totals(
            unlimited_searches, records, group_value, self._scratch
        )
        if ranked is None:
            return totals
        return union_by_name(
            totals,
            compute_row_totals(ranked.where("row_limit IS NOT NULL"), group_value),
        )


def answer_requests(
    saved_requests: DataFrame, kind: str, ledger: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Publish the results of all saved requests of one kind, and read them back.

    Rejected requests of that kind and requests of unknown kind go to ``refused_<kind>_requests``.
    """
    validated = requests.validate_requests(saved_requests)
    is_relevant = (F.col("request_kind") == kind) | (
        F.col("refusal") == requests.UNKNOWN_KIND
    )
    warehouse.publish(
        f"refused_{kind}_requests",
        validated.where(is_relevant & F.isnotnull("refusal")),
    )
    valid_requests = requests.filter_valid_requests(validated, kind)
    with Scratch(warehouse.spark) as scratch:
        if kind == requests.FIND:
            results = requests.find_results(valid_requests, ledger)
        else:
            searches = criteria.validate_searches(requests.to_searches(valid_requests))
            totals = _SearchRun(searches, ledger, Settings(), scratch).totals()
            results = totals.selectExpr(
                "question_id AS request_id", "group_value", *_METRIC_COLUMNS
            )
        return warehouse.publish(
            f"{kind}_results", _cluster_results(results, "request_id")
        )


def break_down_requests(
    saved_requests: DataFrame,
    ledger: DataFrame,
    settings: Settings,
    warehouse: Warehouse,
    fields: Sequence[str] = BREAKDOWN_FIELDS,
) -> DataFrame:
    """Publish each saved request's totals grouped by each of ``fields``, and read them back.

    A request's own ``group_field`` is ignored. Rejected requests go to ``refused_breakdowns``.
    """
    ungrouped = saved_requests.withColumn("group_field", F.lit(None).cast("string"))
    validated = requests.validate_requests(
        ungrouped, (requests.FIND, requests.AGGREGATE)
    )
    warehouse.publish("refused_breakdowns", validated.where("refusal IS NOT NULL"))
    searches = criteria.validate_searches(
        requests.to_searches(validated.where("refusal IS NULL"))
    )
    with Scratch(warehouse.spark) as scratch:
        totals = _SearchRun(searches, ledger, settings, scratch, fields).totals()
        results = totals.selectExpr("question_id AS request_id", *_BREAKDOWN_COLUMNS)
        return warehouse.publish(
            "breakdowns", _cluster_results(results, "request_id", "field_name")
        )


def total_searches(
    searches: DataFrame, ledger: DataFrame, settings: Settings, warehouse: Warehouse
) -> DataFrame:
    """Publish the count, total and average for each row of ``searches``, and read them back.

    ``criteria.CRITERIA_TYPES`` lists the input columns. Each search is grouped by its own
    ``group_field``, which may be any record field. Invalid searches (non-null ``doubt``) go to
    ``refused_searches``.
    """
    with Scratch(warehouse.spark) as scratch:
        run = _SearchRun(
            _validate_searches(searches, warehouse), ledger, settings, scratch
        )
        totals = run.totals(
            ranked=run.ranked(run.searches.where("row_limit IS NOT NULL"))
        )
        results = totals.selectExpr("question_id", *_BREAKDOWN_COLUMNS)
        return warehouse.publish(
            "search_totals", _cluster_results(results, "question_id")
        )


def run_searches(
    searches: DataFrame, ledger: DataFrame, settings: Settings, warehouse: Warehouse
) -> DataFrame:
    """Publish the ranked matches for each row of ``searches``, and read them back.

    ``criteria.CRITERIA_TYPES`` lists the input columns. Invalid searches (non-null ``doubt``) go to
    ``refused_searches``.
    """
    with Scratch(warehouse.spark) as scratch:
        validated = _validate_searches(searches, warehouse)
        run = _SearchRun(
            validated, ledger, settings, scratch, shown_fields=_LISTING_FIELDS
        )
        return warehouse.publish(
            "search_results", _build_listing(run.ranked(run.searches), settings)
        )


def run_listing_questions(
    questions_df: DataFrame,
    ledger: DataFrame,
    settings: Settings,
    warehouse: Warehouse,
    today: date | None = None,
) -> DataFrame:
    """Pass the listing questions to ``run_searches``; any unparseable question is rejected."""
    with Scratch(warehouse.spark) as scratch:
        parsed = scratch.stage(_parse_questions(questions_df, ledger, today))
        searches = parsed.where(
            (F.col("purpose") == questions.LIST) | F.isnotnull("doubt")
        )
        return run_searches(searches, ledger, settings, warehouse)


def answer_questions(
    questions_df: DataFrame,
    ledger: DataFrame,
    settings: Settings,
    warehouse: Warehouse,
    today: date | None = None,
) -> DataFrame:
    """Publish a text answer to each question, one row per group, and read the answers back.

    A question is evaluated as of the UTC date of its ``asked_at``, falling back to ``today`` and
    then to its account's latest transaction date. The matching rows of listing questions are
    published as ``question_listings``.
    """
    with Scratch(warehouse.spark) as scratch:
        parsed = scratch.stage(_parse_questions(questions_df, ledger, today))
        validated = criteria.validate_searches(parsed)
        run = _SearchRun(
            validated, ledger, settings, scratch, shown_fields=_LISTING_FIELDS
        )
        is_list = F.col("purpose") == questions.LIST
        questions_to_rank = parsed.where(is_list | F.isnotnull("row_limit"))
        ranked = scratch.stage(
            run.ranked(run.searches.join(questions_to_rank, "question_id", "left_semi"))
        )
        aggregate_only = questions_to_rank.join(
            parsed.where(is_list), "question_id", "left_anti"
        )
        listing_rows = sparse_join(ranked, aggregate_only, ["question_id"], "left_anti")
        warehouse.publish("question_listings", _build_listing(listing_rows, settings))
        group_totals = scratch.stage(run.totals(no_value="", ranked=ranked))
        return warehouse.publish(
            "question_answers", answers.answer(parsed, group_totals)
        )


def _validate_searches(searches: DataFrame, warehouse: Warehouse) -> DataFrame:
    validated = criteria.validate_searches(searches)
    warehouse.publish("refused_searches", validated.where("doubt IS NOT NULL"))
    return validated


def _parse_questions(
    questions_df: DataFrame, ledger: DataFrame, today: date | None
) -> DataFrame:
    asked_at = (
        F.col("asked_at")
        if "asked_at" in questions_df.columns
        else F.lit(None).cast("timestamp")
    )
    utc_date = F.date_from_unix_date(
        F.floor(F.unix_seconds(asked_at) / SECONDS_PER_DAY).cast("int")
    )
    dated = questions_df.withColumn("asked_on", F.coalesce(utc_date, F.lit(today)))
    account_rows = prefilter_by_accounts(ledger, dated.where("asked_on IS NULL"))
    last_txn_dates = account_rows.groupBy(*ACCOUNT_KEY).agg(
        F.max("txn_date").alias("last_day")
    )
    with_last_day = skew_safe_join(
        ensure_min_parallelism(dated), last_txn_dates, ACCOUNT_KEY, "left"
    )
    asked_on = F.coalesce("asked_on", "last_day", F.current_date())
    return questions.parse_questions(with_last_day.withColumn("asked_on", asked_on))


def _build_listing(ranked: DataFrame, settings: Settings) -> DataFrame:
    enriched = enrich.enrich(
        _cluster_results(ranked, "question_id", "rank_no"), settings
    )
    recipient = F.col("counterparty.recipient_name")
    return enriched.withColumn("recipient_name", recipient).select(*_LISTING_COLUMNS)


def _cluster_results(results: DataFrame, key: str, *sort_columns: str) -> DataFrame:
    """Cluster the results by ``key`` so that reading one search benefits from data skipping."""
    return results.hint("rebalance", key).sortWithinPartitions(key, *sort_columns)
