"""Searches on any field of the transaction record.

A search is a row with its own ``question_id``, an ``account_id`` and any of the criteria in
``CRITERIA_TYPES``. A null or missing criterion does not filter the results.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.money import TOTAL, turnover
from ledgermill.functions.text import first_match, collection_literal, is_full_match
from ledgermill.operators.pairing import MAX_DAY_NUMBER, SearchStep, to_day_number
from ledgermill.operators.records import ALL, FIELD_TYPES
from ledgermill.operators.search import DATE_BOUND_PATTERN
from ledgermill.relational import alias_columns, record

_RANGE_FIELDS = ("amount", "debit", "credit", "balance")
CONDITION_TYPES = {
    # Case-insensitive substring match on the description.
    "keyword": "string",
    # Equality filters on record fields; string comparison is case-insensitive.
    **FIELD_TYPES,
    # Inclusive bounds.
    **{f"{bound}_{name}": TOTAL for name in _RANGE_FIELDS for bound in ("min", "max")},
}
CRITERIA_TYPES = {
    # Date ranges to search; a null endpoint is unbounded.
    "spans": "array<struct<first: date, last: date>>",
    # Inclusive bounds in YYYY-MM-DD format. They need not be valid calendar dates.
    "date_from": "string",
    "date_to": "string",
    **CONDITION_TYPES,
    # A row's amount is its debit (the default), its credit, or their sum (turnover).
    "measure_name": "string",
    "sort_order": "string",
    "row_limit": "bigint",
    # The record field to group totals by; list queries ignore it.
    "group_field": "string",
}
MEASURES = ("debit", "credit", "turnover")
SORT_ORDERS = ("earliest", "latest", "smallest", "largest")

# Prefix for the condition columns of a prepared search, to avoid collisions with record fields.
CONDITION_PREFIX = "wanted_"
# Joins and aggregations filter on these conditions directly, so they are always included.
_REQUIRED_CONDITIONS = ("category", "min_debit", "min_amount", "max_amount")


class PreparedSearches(NamedTuple):
    """Normalized searches, the record fields they require, and the fields they group by."""

    searches: DataFrame
    fields: list[str]
    split_fields: list[str]


def validate_searches(searches: DataFrame) -> DataFrame:
    """Add missing criteria as null columns and record any validation error in ``doubt``."""
    column_types = CRITERIA_TYPES | {"doubt": "string"}
    source_exprs = {
        name: name if name in searches.columns else "NULL" for name in column_types
    }
    normalized = searches.withColumns(
        {
            name: F.expr(f"CAST({source_exprs[name]} AS {data_type})")
            for name, data_type in column_types.items()
        }
    )
    date_checks = [
        is_full_match(F.col(bound), DATE_BOUND_PATTERN)
        for bound in ("date_from", "date_to")
    ]
    validation_rules = (
        (~reduce(and_, date_checks), "A date bound must be written YYYY-MM-DD."),
        (~F.col("measure_name").isin(*MEASURES), "There is no such measure."),
        (~F.col("sort_order").isin(*SORT_ORDERS), "There is no such order."),
        (F.col("row_limit") < 0, "A limit cannot be negative."),
        (
            ~F.array_contains(
                collection_literal(list(FIELD_TYPES)), F.col("group_field")
            ),
            "There is no such field.",
        ),
    )
    return normalized.withColumn(
        "doubt", F.coalesce("doubt", first_match(validation_rules))
    )


def prepare_searches(
    validated_searches: DataFrame, group_fields: Sequence[str] = ()
) -> PreparedSearches:
    """Normalize the valid searches and prune optional condition columns that none of them uses.

    ``days`` holds non-overlapping ranges of day numbers. ``splits`` lists the fields to group by,
    each separately: ``group_fields`` if given, otherwise the search's ``group_field``.
    """
    if unknown_fields := set(group_fields) - FIELD_TYPES.keys():
        raise ValueError(f"The record has no field {', '.join(sorted(unknown_fields))}")
    valid_searches = validated_searches.where("doubt IS NULL")
    usage_exprs = (
        "collect_set(group_field)",
        *(f"count({name})" for name in CONDITION_TYPES),
    )
    search_group_fields, *usage_counts = valid_searches.selectExpr(*usage_exprs).first()
    used_conditions = [
        name
        for name, count in zip(CONDITION_TYPES, usage_counts)
        if count or name in _REQUIRED_CONDITIONS
    ]
    default_splits = F.array(F.coalesce("group_field", F.lit(ALL)))
    projection = alias_columns(
        days=_merge_day_ranges(),
        measure_name=F.coalesce("measure_name", F.lit("debit")),
        sort_order=F.coalesce("sort_order", F.lit("earliest")),
        splits=(
            collection_literal(list(dict.fromkeys(group_fields)))
            if group_fields
            else default_splits
        ),
        **{CONDITION_PREFIX + name: F.col(name) for name in used_conditions},
    )
    split_fields = set(group_fields or search_group_fields)
    required_fields = {
        *map(_get_condition_field, used_conditions),
        *split_fields,
    } & FIELD_TYPES.keys()
    searches = valid_searches.select(
        "question_id", "account_id", "row_limit", *projection
    )
    return PreparedSearches(searches, sorted(required_fields), sorted(split_fields))


def measure_columns() -> dict[str, Column]:
    """Return the amount expression for each of the ``MEASURES``."""
    return {"debit": F.col("debit"), "credit": F.col("credit"), "turnover": turnover()}


def explode_day_ranges(searches: DataFrame) -> DataFrame:
    """Explode each prepared search into one row per range in ``days``."""
    return searches.select("*", F.inline("days")).drop("days")


def filter_searches_using_field(field: str, searches: DataFrame) -> DataFrame:
    """Return the prepared searches that filter on or group by ``field``."""
    condition_columns = (
        CONDITION_PREFIX + name
        for name in CONDITION_TYPES
        if _get_condition_field(name) == field
    )
    not_null_checks = (
        F.isnotnull(name) for name in condition_columns if name in searches.columns
    )
    return searches.where(
        reduce(or_, not_null_checks, F.array_contains("splits", field))
    )


def join_matching_records(
    search_ranges: DataFrame, records: DataFrame, join_fn: SearchStep
) -> DataFrame:
    """Join each search to the records that meet its conditions, and add their ``amount``.

    ``search_ranges`` are prepared searches with ``first_day`` and ``last_day`` instead of ``days``.
    ``join_fn`` is one of the join functions in ``pairing``.
    """
    amount = first_match(
        (F.col("measure_name") == name, column)
        for name, column in measure_columns().items()
    )
    conditions = [
        name
        for name in CONDITION_TYPES
        if CONDITION_PREFIX + name in search_ranges.columns and name != "category"
    ]
    joined = join_fn(search_ranges, records).withColumn("amount", amount.cast(TOTAL))
    return joined.where(
        reduce(
            and_,
            (
                F.isnull(CONDITION_PREFIX + name) | _build_predicate(name)
                for name in conditions
            ),
        )
    )


def _get_condition_field(condition: str) -> str:
    if condition == "keyword":
        return "description"
    return condition.removeprefix("min_").removeprefix("max_")


def _build_predicate(condition: str) -> Column:
    value = F.col(_get_condition_field(condition))
    filter_value = F.col(CONDITION_PREFIX + condition)
    if CONDITION_TYPES[condition] == "string":
        value = F.upper(value)
        filter_value = F.upper(filter_value)
    if condition in FIELD_TYPES:
        return value == filter_value
    if condition == "keyword":
        return value.contains(filter_value)
    return (
        value >= filter_value if condition.startswith("min_") else value <= filter_value
    )


def _merge_day_ranges() -> Column:
    def parse_bound(name: str, default: int) -> Column:
        return F.coalesce(F.replace(name, F.lit("-")).try_cast("int"), F.lit(default))

    def clip_to_bounds(span: Column) -> Column:
        return record(
            first_day=F.greatest(
                to_day_number(span.first), parse_bound("date_from", 0)
            ),
            last_day=F.least(
                to_day_number(span.last), parse_bound("date_to", MAX_DAY_NUMBER)
            ),
        )

    def append_non_overlapping(acc: Column, day_range: Column) -> Column:
        first_day = F.greatest(
            day_range.first_day, F.try_element_at(acc, F.lit(-1)).last_day + 1
        )
        appended = F.array_append(
            acc, record(first_day=first_day, last_day=day_range.last_day)
        )
        return F.when(first_day <= day_range.last_day, appended).otherwise(acc)

    spans = F.coalesce("spans", collection_literal([{}], CRITERIA_TYPES["spans"]))
    empty_ranges = collection_literal(
        [], "array<struct<first_day: int, last_day: int>>"
    )
    return F.aggregate(
        F.sort_array(F.transform(spans, clip_to_bounds)),
        empty_ranges,
        append_non_overlapping,
    )
