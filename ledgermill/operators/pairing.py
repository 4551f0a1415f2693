"""Pairing many searches with the ledger rows of their accounts.

Only the rows within *reach* of the searches, by their days and categories, cross the one shuffle.

A *small* account meets all its searches in one task. The rows of a *busy* one are filed in *cells*
by month and shelf: that of their category, and that of any category. A search is copied only to the
cells that it touches. A large cell is cut into slices, so the searches of a very busy account,
whose work is their number times its rows, spread over tasks.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.text import null_to_empty
from ledgermill.keys import ACCOUNT_KEY
from ledgermill.relational import (
    bloom_bit_mask,
    alias_columns,
    split_by_bloom_filter,
    skew_safe_join,
    union_by_name,
)

# An account is small up to so many rows and searches together.
SMALL_ACCOUNT = 2048
ROWS_PER_SLICE = 512
# Only the largest so many are cut up. Any other is a tiny share of the data, and is joined whole.
MAX_BUSY_ACCOUNTS = 10_000
MAX_SLICED_CELLS = 100_000
MAX_DAY_NUMBER = 99_999_999
# A prime, so that ids that rise in even steps spread over all slots.
PREFILTER_SLOTS = 1_048_573

# A step that takes searches and ledger rows.
SearchStep = Callable[[DataFrame, DataFrame], DataFrame]

_ACCOUNT_CATEGORY_KEY = ("account_id", "shelf")
_CELL_KEY = (*_ACCOUNT_CATEGORY_KEY, "month_no", "zone")


class ZoneMap(NamedTuple):
    """A finer cut of the cells: a row's zone, figures of a cell, and a search's test of those."""

    zone: Column
    figures: Sequence[Column]
    may_match: Column


def to_day_number(day: Column) -> Column:
    """A date as the number ``YYYYMMDD``; unlike dates, these allow bounds such as June 31."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.day(day)


def dispatch_by_account_size(
    searches: DataFrame, rows: DataFrame, if_small: SearchStep, if_busy: SearchStep
) -> DataFrame:
    """The results of one step for the small accounts, and of another for the busy ones.

    The accounts are counted at once.
    """
    both = union_by_name(
        rows.select(*ACCOUNT_KEY),
        searches.select(*ACCOUNT_KEY, F.lit(True).alias("is_search")),
    )
    figures = alias_columns(size=F.count("*"), searches=F.count("is_search"))
    sizes = both.dropna(subset=ACCOUNT_KEY).groupBy(*ACCOUNT_KEY).agg(*figures)
    largest_first = sizes.where(F.col("size") > SMALL_ACCOUNT).orderBy(
        F.desc("size"), *ACCOUNT_KEY
    )
    busy = largest_first.take(MAX_BUSY_ACCOUNTS)

    is_small = ~_is_account_in([own.account_id for own in busy])
    results = if_small(searches.where(is_small), rows.where(is_small))
    if searched := [own.account_id for own in busy if own.searches]:
        is_busy = _is_account_in(searched)
        results = union_by_name(
            results, if_busy(searches.where(is_busy), rows.where(is_busy))
        )
    return results


def prefilter_rows(
    searches: DataFrame, rows: DataFrame, slots: int = PREFILTER_SLOTS
) -> DataFrame:
    """Without shuffling them, the rows that ``pair_with_rows`` may pair with any of the searches.

    At most so many ``slots`` are broadcast. Accounts that share one only let more rows through; the
    later join decides the result.
    """
    return rows.join(*_build_prefilter(searches, slots), "left_semi")


def nullify_unneeded_field(
    searches: DataFrame, rows: DataFrame, field: str
) -> DataFrame:
    """All rows, but with a ``field`` that only these searches read left null beyond their reach."""
    marked = rows.join(*_build_prefilter(searches, PREFILTER_SLOTS), "left")
    return marked.withColumn(field, F.when(F.isnotnull("_slot"), F.col(field))).select(
        rows.columns
    )


def range_join_rows(searches: DataFrame, rows: DataFrame) -> DataFrame:
    """Each search with the rows of its account that lie in its days and have its category.

    A search has ``account_id``, the day numbers ``first_day`` and ``last_day``, and a
    ``wanted_category`` that matches in any case; a null does not narrow it.
    """
    return dispatch_by_account_size(searches, rows, pair_by_account, pair_by_cell)


def pair_by_account(searches: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs of small accounts, by account, so that ranking or adding them takes no shuffle."""
    pairs = searches.hint("merge").join(
        prefilter_rows(searches, rows), list(ACCOUNT_KEY)
    )
    has_category = F.isnull("wanted_category") | (
        F.upper("category") == F.upper("wanted_category")
    )
    return pairs.where(
        to_day_number(F.col("txn_date")).between(*_day_bounds()) & has_category
    )


def pair_by_cell(
    searches: DataFrame, rows: DataFrame, zones: ZoneMap | None = None
) -> DataFrame:
    """The pairs of busy accounts, spread over tasks."""
    first_day, last_day = _day_bounds()
    zone, figures, may_match = zones or ZoneMap(F.lit(0), (), F.lit(True))
    day = to_day_number(F.col("txn_date"))
    shelved = searches.withColumn("shelf", _category_key("wanted_category"))
    shelves = F.array_distinct(F.array(_category_key("category"), F.lit("")))
    filed = prefilter_rows(searches, rows).withColumns(
        {"month_no": F.floor(day / 100), "zone": zone}
    )
    filed, _ = split_by_bloom_filter(
        filed.withColumn("shelf", F.explode(shelves)), shelved, _ACCOUNT_CATEGORY_KEY
    )
    cells = filed.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count("*") / ROWS_PER_SLICE).alias("slices"), *figures
    )
    large = (
        cells.where("slices > 1")
        .select(*_CELL_KEY, "slices")
        .orderBy(F.desc("slices"), *_CELL_KEY)
    )
    cuts = F.broadcast(large.limit(MAX_SLICED_CELLS))
    slices = F.coalesce("slices", F.lit(1))

    copies = (
        skew_safe_join(shelved, cells, _ACCOUNT_CATEGORY_KEY)
        .where(
            F.col("month_no").between(F.floor(first_day / 100), F.floor(last_day / 100))
        )
        .where(may_match)
        .select(*searches.columns, *_CELL_KEY[1:])
        .hint("rebalance")
        .join(cuts, list(_CELL_KEY), "left")
        .withColumn("slice_no", F.explode(F.sequence(F.lit(0), slices - 1)))
    )
    slice_no = F.pmod(F.xxhash64("txn_id"), slices)
    sliced = filed.join(cuts, list(_CELL_KEY), "left").withColumn("slice_no", slice_no)
    pairs = sliced.join(copies, [*_CELL_KEY, "slice_no"])
    return pairs.where(day.between(first_day, last_day)).drop(
        *_CELL_KEY[1:], "slices", "slice_no"
    )


def _build_prefilter(searches: DataFrame, slots: int) -> tuple[DataFrame, Column]:
    """One row for each slot in use, and the condition that joins it to the rows within its reach.

    An account's slot holds a Bloom filter of the searched shelves, and the first and last day of
    the searches with a category and of those without.
    """
    account = F.col("account_id").cast("bigint")
    day = to_day_number(F.col("txn_date"))
    slot, (first_day, last_day) = F.pmod(account, F.lit(slots)), _day_bounds()

    def bits(shelf: Column) -> Column:
        return bloom_bit_mask(F.xxhash64(account, shelf))

    def ends(kind: str, is_of_kind: Column) -> tuple[Column, Column]:
        first = F.min(F.when(is_of_kind, first_day))
        last = F.max(F.when(is_of_kind, last_day))
        return first.alias(f"_first_{kind}"), last.alias(f"_last_{kind}")

    def reaches(kind: str, shelf: Column) -> Column:
        is_searched = bits(shelf).bitwiseAND(F.bitwise_not("_shelves")) == 0
        return (
            day.between(F.col(f"_first_{kind}"), F.col(f"_last_{kind}")) & is_searched
        )

    reach = searches.groupBy(slot.alias("_slot")).agg(
        F.bit_or(bits(_category_key("wanted_category"))).alias("_shelves"),
        *ends("any", F.isnull("wanted_category")),
        *ends("own", F.isnotnull("wanted_category")),
    )
    by_category = F.isnotnull("category") & reaches("own", _category_key("category"))
    return F.broadcast(reach), (slot == F.col("_slot")) & (
        reaches("any", F.lit("")) | by_category
    )


def _day_bounds() -> tuple[Column, Column]:
    return F.zeroifnull("first_day"), F.coalesce("last_day", F.lit(MAX_DAY_NUMBER))


def _is_account_in(ids: list[int]) -> Column:
    return F.expr(
        f"account_id IN ({', '.join(f'{own:d}L' for own in ids)})" if ids else "false"
    )


def _category_key(category: str) -> Column:
    return null_to_empty(F.concat(F.lit("="), F.upper(category)))
