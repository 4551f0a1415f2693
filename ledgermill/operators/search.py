"""Ledger queries: equality, range, case-insensitive and top-N searches, and related-row lookups."""

import calendar
import re
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.money import TOTAL, turnover
from ledgermill.functions.text import first_match
from ledgermill.keys import GLOBAL_KEY
from ledgermill.relational import filter_without_pushdown, top_n_per_group

DATE_BOUND_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def find_equal(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Return the rows that match all equality filters.

    Column names may be dotted paths, and nulls never match. A ``month_year`` filter also adds
    bounds on ``txn_date``, which are pushed down to the file scan.
    """
    month = filters.get("month_year")
    if "txn_date" in df.columns and re.fullmatch(DATE_BOUND_PATTERN, f"{month}-01"):
        df = find_in_range(df, f"{month}-01", f"{month}-31")
    for name, value in filters.items():
        df = df.where(F.col(name) == value)
    return df


def find_in_range(
    ledger: DataFrame,
    date_from: str | None = None,
    date_to: str | None = None,
    min_debit: Decimal | None = None,
    max_debit: Decimal | None = None,
) -> DataFrame:
    """Return the rows within the given inclusive bounds, which are pushed down to the file scan.

    Date bounds use ``YYYY-MM-DD`` and do not have to be valid calendar dates: ``2025-06-31`` ends
    a range on June 30 or starts one on July 1. Partition pruning applies if the ledger is
    partitioned by month.
    """
    txn_date = F.col("txn_date")
    has_month_column = "month_year" in ledger.columns
    if date_from is not None:
        nearest = _nearest_valid_date(date_from)
        ledger = ledger.where(
            txn_date >= nearest if nearest >= date_from else txn_date > nearest
        )
        ledger = (
            ledger.where(F.col("month_year") >= date_from[:7])
            if has_month_column
            else ledger
        )
    if date_to is not None:
        nearest = _nearest_valid_date(date_to)
        ledger = ledger.where(
            txn_date <= nearest if nearest <= date_to else txn_date < nearest
        )
        ledger = (
            ledger.where(F.col("month_year") <= date_to[:7])
            if has_month_column
            else ledger
        )
    if min_debit is not None:
        ledger = ledger.where(F.col("debit") >= min_debit)
    if max_debit is not None:
        ledger = ledger.where(F.col("debit") <= max_debit)
    return ledger


def find_ignoring_case(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Return the rows where ``column`` equals one of ``names``, adding the match as ``search_name``.

    Case and Unicode normalization form are ignored; accents, spaces and punctuation are not.
    """
    collated = F.collate(column, "UNICODE_CI")
    labeled = df.withColumn(
        "search_name", first_match((collated == name, name) for name in names)
    )
    return filter_without_pushdown(labeled, F.isnotnull("search_name"))


def find_largest_transactions(
    ledger: DataFrame, count: int, by: Sequence[str] = GLOBAL_KEY
) -> DataFrame:
    """Return the top ``count`` transactions per group by turnover, ranked in ``rank_no``."""
    with_turnover = ledger.withColumn("turnover", turnover().cast(TOTAL))
    return top_n_per_group(with_turnover, by, [F.desc("turnover"), "txn_id"], count)


def attach_related(
    df: DataFrame,
    related: DataFrame,
    key: str,
    name: str,
    item: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add an array column ``name`` with one ``item`` per distinct related row, joined on ``key``.

    The array is sorted by ``order``. Rows without a match get an empty array rather than null.
    """
    sorted_entries = F.sort_array(F.collect_set(F.struct(*order, item.alias("item"))))
    items_by_key = related.groupBy(key).agg(sorted_entries["item"].alias(name))
    return df.join(items_by_key, key, "left").withColumn(
        name, F.coalesce(name, F.array())
    )


def _nearest_valid_date(bound: str) -> str:
    """Clamp ``bound`` to a valid date, such that no other valid date sorts between the two."""
    if not re.fullmatch(DATE_BOUND_PATTERN, bound):
        raise ValueError(f"A date bound must be written YYYY-MM-DD, not {bound!r}")
    year, month, day = map(int, bound.split("-"))
    if year == 0 or month == 0:
        year, month, day = max(year, 1), 1, 1
    elif month > 12:
        month, day = 12, 31
    return date(
        year, month, min(max(day, 1), calendar.monthrange(year, month)[1])
    ).isoformat()
