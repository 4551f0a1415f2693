"""Rank the matching rows of many searches, each with its own sort order and limit.

Searches on a small account are ranked in the task that joins their rows. On a busy (skewed)
account, a search with a limit first has its matches counted by day or by amount bucket. The counts
give a *cutoff* that bounds its results and narrows the search before the join. The number of rows
joined and kept therefore scales with the limit rather than with account size.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.money import TOTAL, log_bucket
from ledgermill.functions.text import first_match
from ledgermill.operators.criteria import (
    CONDITION_PREFIX,
    explode_day_ranges,
    join_matching_records,
    measure_columns,
)
from ledgermill.operators.pairing import (
    SearchStep,
    ZoneMap,
    dispatch_by_account_size,
    to_day_number,
    pair_by_account,
    pair_by_cell,
)
from ledgermill.operators.range_totals import compute_range_totals
from ledgermill.relational import (
    alias_columns,
    rank_in_blocks,
    record,
    union_by_name,
    top_n_per_group,
)
from ledgermill.sources.scratch import Scratch

# Spark pushes limits up to this value down into each task, before any shuffle.
SMALL_LIMIT_THRESHOLD = 1000

_MIN_AMOUNT = f"{CONDITION_PREFIX}min_amount"
_MAX_AMOUNT = f"{CONDITION_PREFIX}max_amount"
_LEADING_BITS = 5


def rank_records(
    searches: DataFrame,
    records: DataFrame,
    scratch: Scratch,
    short_list: int = SMALL_LIMIT_THRESHOLD,
) -> DataFrame:
    """Rank each prepared search's records in ``rank_no``, breaking ties by lowest ``txn_id``."""
    busy_step = partial(_rank_skewed_accounts, scratch=scratch, short_list=short_list)
    ranked = dispatch_by_account_size(
        searches, records, _rank_small_accounts, busy_step
    )
    return ranked.withColumn("rank_no", F.col("rank_no").cast("bigint"))


def _rank_small_accounts(searches: DataFrame, records: DataFrame) -> DataFrame:
    search_window = Window.partitionBy("account_id", "question_id")
    rank = F.row_number().over(
        search_window.orderBy(_sort_key(F.col("sort_order")), "txn_id")
    )
    ranked = _select_matches(
        explode_day_ranges(searches), records, pair_by_account
    ).withColumn("rank_no", rank)
    return ranked.where("row_limit IS NULL OR rank_no <= row_limit")


def _rank_skewed_accounts(
    searches: DataFrame, records: DataFrame, scratch: Scratch, short_list: int
) -> DataFrame:
    """Rank the matching records of busy accounts.

    Limits up to ``short_list`` are applied within the join tasks, however many rows tie at the
    cutoff. Matches for the other searches are staged and ranked in blocks, so that no search is
    sorted in a single task.
    """
    limit = F.col("row_limit")
    sort_order = F.col("sort_order")
    has_small_limit = (limit <= short_list).eqNullSafe(True)
    aggs = (
        F.count(limit),
        F.max(F.when(has_small_limit, limit)),
        F.count_if(~has_small_limit),
    )
    num_limited, max_small_limit, num_large_searches = searches.agg(*aggs).first()
    ranges = explode_day_ranges(searches)
    if num_limited:
        cutoffs = compute_cutoffs(searches.where(limit > 0), records, scratch)
        ranges = scratch.stage(
            _narrow_ranges_to_cutoff(ranges.join(cutoffs, "question_id", "left"))
        )

    partition_key = ["question_id"]
    ordering = [_sort_key(sort_order), "txn_id"]
    pair_by_amount_zone = partial(pair_by_cell, zones=_build_amount_zone_map())
    small_limit_matches = _select_matches(
        ranges.where(has_small_limit & (limit > 0)), records, pair_by_amount_zone
    )
    ranked = top_n_per_group(
        small_limit_matches, partition_key, ordering, max_small_limit or 0
    ).where("rank_no <= row_limit")
    if num_large_searches:
        staged = scratch.stage(
            _select_matches(ranges.where(~has_small_limit), records, pair_by_cell)
        )
        ranked = union_by_name(
            ranked,
            rank_in_blocks(
                staged,
                partition_key,
                _block_upper_bound(sort_order),
                ordering,
                "row_limit",
            ),
        )
    return ranked


def compute_cutoffs(
    searches: DataFrame, records: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return as ``cut_off`` the first block at which each search reaches its limit, if any."""
    split_by_order = searches.withColumn("splits", F.array("sort_order"))
    block_totals = compute_range_totals(
        split_by_order, records, _block_upper_bound(F.col("split")), scratch
    )
    cumulative_window = Window.partitionBy("question_id").orderBy("group_value")
    return (
        block_totals.withColumn(
            "reached", F.sum("transaction_count").over(cumulative_window)
        )
        .join(searches.select("question_id", "row_limit"), "question_id")
        .where("reached >= row_limit AND reached - transaction_count < row_limit")
        .selectExpr("question_id", "group_value AS cut_off")
    )


def _select_matches(
    ranges: DataFrame, records: DataFrame, join_step: SearchStep
) -> DataFrame:
    search_cols = ("question_id", "sort_order", "row_limit", "splits", "amount")
    return join_matching_records(ranges, records, join_step).select(
        *search_cols, *records.columns
    )


def _is_amount_order(sort_order: Column) -> Column:
    return sort_order.isin("smallest", "largest")


def _sort_key(sort_order: Column) -> Column:
    """Return an ascending integer sort key: cents or day number, negated for descending orders."""
    cents = (F.col("amount") * 100).cast("bigint")
    value = F.when(_is_amount_order(sort_order), cents).otherwise(
        to_day_number(F.col("txn_date"))
    )
    return value * F.when(sort_order.isin("latest", "largest"), -1).otherwise(1)


def _block_upper_bound(sort_order: Column) -> Column:
    """Return the largest sort key in a row's block.

    Date orders use one block per day. Amount orders round the key up to a few leading bits.
    """
    sort_key = _sort_key(sort_order)
    trailing_bits = F.greatest(
        F.ceil(F.log2(F.abs(sort_key) + 1)) - _LEADING_BITS, F.lit(0)
    )
    block_width = F.when(
        _is_amount_order(sort_order), F.pow(2, trailing_bits).cast("bigint")
    ).otherwise(1)
    return sort_key + F.pmod(-sort_key, block_width)


def _narrow_ranges_to_cutoff(ranges: DataFrame) -> DataFrame:
    def cutoff_for(sort_order: str) -> Column:
        return F.when(F.col("sort_order") == sort_order, F.col("cut_off"))

    def cents_to_amount(cents: Column) -> Column:
        return (cents.cast(TOTAL) / 100).cast(TOTAL)

    return ranges.withColumns(
        {
            "first_day": F.greatest("first_day", -cutoff_for("latest")),
            "last_day": F.least("last_day", cutoff_for("earliest")),
            _MIN_AMOUNT: F.greatest(
                _MIN_AMOUNT, cents_to_amount(-cutoff_for("largest"))
            ),
            _MAX_AMOUNT: F.least(_MAX_AMOUNT, cents_to_amount(cutoff_for("smallest"))),
        }
    )


def _build_amount_zone_map() -> ZoneMap:
    """Build a min/max zone map on amounts, so a search can skip cells outside its bounds."""
    min_max_aggs = {
        f"{name}s": record(low=F.min(measure), high=F.max(measure))
        for name, measure in measure_columns().items()
    }
    cell_bounds = first_match(
        (F.col("measure_name") == name, F.col(f"{name}s")) for name in measure_columns()
    )
    is_out_of_range = (cell_bounds["high"] < F.col(_MIN_AMOUNT)) | (
        cell_bounds["low"] > F.col(_MAX_AMOUNT)
    )
    zone = F.xxhash64(log_bucket(F.col("debit"), 2), log_bucket(F.col("credit"), 2))
    return ZoneMap(
        zone, alias_columns(**min_max_aggs), ~is_out_of_range.eqNullSafe(True)
    )
