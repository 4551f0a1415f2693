"""Compute totals for many searches, at a cost per search that does not scale with account size.

Searches on a small account are aggregated in the task that joins their rows. Searches on a busy
(skewed) account are answered from prefix sums, without joining each search to its rows.

Searches that differ only in date range and minimum debit share a *threshold index* (``ladder_id``).
Each index is joined to its account's rows once, and stores daily prefix sums (``history``) for each
group. The total for a date range of any length is then the difference between two lookups.

An index's thresholds (``rungs``) are the minimum debits in descending order, and the prefix sums
are stored in a Fenwick tree over them. Each row updates, and each search with a minimum debit
reads, a logarithmic number of nodes. A search without a minimum reads only the root.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.money import safe_divide, total
from ledgermill.operators.criteria import (
    CONDITION_PREFIX,
    explode_day_ranges,
    join_matching_records,
)
from ledgermill.operators.pairing import (
    dispatch_by_account_size,
    to_day_number,
    pair_by_account,
    pair_by_cell,
)
from ledgermill.relational import filter_without_pushdown, alias_columns
from ledgermill.sources.scratch import Scratch

# An index holds fewer than 2 ** LEVEL_BITS thresholds; any more overflow into additional indexes.
LEVEL_BITS = 10
# Prefix sums are replicated once per this many lookups, which spreads a hot index across tasks.
LOOKUPS_PER_REPLICA = 256

_MIN_DEBIT_COLUMN = f"{CONDITION_PREFIX}min_debit"
_GROUP_KEY = ("split", "group_value")
_RESULT_KEY = ("question_id", "account_id", *_GROUP_KEY)


def compute_range_totals(
    searches: DataFrame,
    records: DataFrame,
    group_value: Column,
    scratch: Scratch,
    rung_bits: int = LEVEL_BITS,
) -> DataFrame:
    """Compute each prepared search's count, total and average per ``split`` and ``group_value``.

    ``group_value`` is evaluated on a record, its ``amount``, and one of the search's ``splits``,
    exposed as ``split``. Groups with no matching rows are omitted. Row limits are ignored.
    """

    def aggregate_small_accounts(
        small_searches: DataFrame, rows: DataFrame
    ) -> DataFrame:
        return compute_row_totals(
            join_matching_records(
                explode_day_ranges(small_searches), rows, pair_by_account
            ),
            group_value,
        )

    def aggregate_busy_accounts(busy_searches: DataFrame, rows: DataFrame) -> DataFrame:
        return _compute_totals_from_prefix_sums(
            busy_searches, rows, group_value, scratch, rung_bits
        )

    return dispatch_by_account_size(
        searches, records, aggregate_small_accounts, aggregate_busy_accounts
    )


def _compute_totals_from_prefix_sums(
    searches: DataFrame,
    records: DataFrame,
    group_value: Column,
    scratch: Scratch,
    rung_bits: int,
) -> DataFrame:
    ranges = build_search_ranges(searches)
    indexes = scratch.stage(build_threshold_indexes(ranges, rung_bits))
    lookups = build_node_lookups(ranges, indexes, rung_bits).join(
        build_prefix_sums(indexes, records, group_value, rung_bits),
        ["ladder_id", "node", "copy"],
    )

    def lookup_prefix_sum(includes_day: Callable[[Column], Column]) -> Column:
        return F.get(
            "history",
            bisect_array("history", lambda entry: includes_day(entry.day)) - 1,
        )

    boundary_sums = {
        "before": lookup_prefix_sum(lambda day: day < F.col("first_day")),
        "through": lookup_prefix_sum(lambda day: day <= F.col("last_day")),
    }
    differences = {
        name: F.zeroifnull(f"through.{name}") - F.zeroifnull(f"before.{name}")
        for name in ("rows", "amount")
    }
    partial_totals = filter_without_pushdown(
        lookups.withColumns(boundary_sums).withColumns(differences), F.col("rows") > 0
    )
    return _merge_partial_totals(partial_totals, F.sum("rows"))


def compute_row_totals(matches: DataFrame, group_value: Column) -> DataFrame:
    """Compute count, total and average directly from matched rows, such as those within a limit."""
    exploded = matches.withColumn("split", F.explode("splits")).withColumn(
        "group_value", group_value
    )
    return _merge_partial_totals(exploded, F.count("*"))


def bisect_array(array_col: str, predicate: Callable[[Column], Column]) -> Column:
    """Count the leading elements of a sorted array that satisfy ``predicate``, by binary search."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(predicate(F.get(array_col, candidate - 1)), candidate).otherwise(
            count
        )

    highest_bit = F.ceil(F.log2(F.size(array_col) + 1)).cast("int")
    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), advance)


def build_search_ranges(searches: DataFrame) -> DataFrame:
    """Return one row per date range, with its minimum debit (``floor``) and ``shared`` conditions."""
    conditions = [
        name
        for name in searches.columns
        if name.startswith(CONDITION_PREFIX) and name != _MIN_DEBIT_COLUMN
    ]
    shared = F.struct("account_id", "measure_name", "splits", *conditions).alias(
        "shared"
    )
    return searches.select(
        "question_id", shared, F.col(_MIN_DEBIT_COLUMN).alias("floor"), F.inline("days")
    )


def build_threshold_indexes(ranges: DataFrame, rung_bits: int) -> DataFrame:
    """Return one row per threshold index, with the overall date bounds of its ranges.

    The generated ids are nondeterministic, so stage the result to keep them stable.
    """
    date_bounds = alias_columns(
        first_day=F.min("first_day"), last_day=F.max("last_day")
    )
    thresholds = ranges.groupBy("shared", "floor").agg(
        *date_bounds, F.count("*").alias("ranges")
    )
    rank = (
        F.row_number().over(Window.partitionBy("shared").orderBy(F.desc("floor"))) - 1
    )
    aggs = alias_columns(
        rungs=F.sort_array(F.collect_list("floor"), asc=False),
        has_root=F.count("floor") < F.count("*"),
        copies=F.ceil(F.sum("ranges") / LOOKUPS_PER_REPLICA),
    )
    numbered = thresholds.withColumn(
        "ladder_no", F.floor(rank / ((1 << rung_bits) - 1))
    )
    indexes = (
        numbered.groupBy("shared", "ladder_no")
        .agg(*date_bounds, *aggs)
        .drop("ladder_no")
    )
    return indexes.withColumn("ladder_id", F.monotonically_increasing_id())


def build_prefix_sums(
    indexes: DataFrame, records: DataFrame, group_value: Column, rung_bits: int
) -> DataFrame:
    """Build prefix sums per tree node and group. Each array holds at most one entry per day."""
    root, node = 1 << rung_bits, F.col("node")
    thresholds_above = bisect_array(
        "rungs", lambda threshold: threshold > F.col("debit")
    )
    series_key = ["ladder_id", "copies", "node", *_GROUP_KEY]
    daily_totals = (
        join_matching_records(
            indexes.select("*", "shared.*").drop("shared"), records, pair_by_cell
        )
        .withColumn("above", thresholds_above)
        .transform(_explode_bits, "above", 0, rung_bits)
        .withColumn("node", F.expr("((above >> bit) + 1) << bit"))
        .where((node <= F.size("rungs")) | (node == root) & F.col("has_root"))
        .withColumn("split", F.explode("splits"))
        .withColumn("group_value", group_value)
        .groupBy(*series_key, to_day_number(F.col("txn_date")).alias("day"))
        .agg(*alias_columns(rows=F.count("*"), amount=total("amount")))
    )
    cumulative_window = Window.partitionBy(*series_key).orderBy("day")
    running_totals = daily_totals.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ("rows", "amount")}
    )
    prefix_sums = F.sort_array(F.collect_list(F.struct("day", "rows", "amount"))).alias(
        "history"
    )
    replica_no = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    return (
        running_totals.groupBy(*series_key)
        .agg(prefix_sums)
        .withColumn("copy", replica_no)
    )


def build_node_lookups(
    ranges: DataFrame, indexes: DataFrame, rung_bits: int
) -> DataFrame:
    """Map each range to the tree nodes that cover exactly the rows meeting its minimum debit."""
    threshold_values = F.when(
        F.col("has_root"), F.array_append("rungs", None)
    ).otherwise(F.col("rungs"))
    thresholds = indexes.select(
        "*", F.posexplode(threshold_values).alias("rung_no", "floor")
    )
    tree_position = F.when(F.isnull("floor"), 1 << rung_bits).otherwise(
        F.col("rung_no") + 1
    )
    # Use a struct as the join key so that null fields compare equal.
    join_key = F.struct("shared", "floor").alias("key")
    positions = thresholds.select(
        join_key, "ladder_id", "copies", tree_position.alias("reach")
    )
    exploded = _explode_bits(
        ranges.select("*", join_key).join(positions, "key"), "reach", 1, rung_bits
    )
    lookup_exprs = (
        "(reach >> bit) << bit AS node",
        "pmod(xxhash64(question_id), copies) AS copy",
    )
    base_cols = (
        "question_id",
        "shared.account_id",
        "first_day",
        "last_day",
        "ladder_id",
    )
    return exploded.selectExpr(*base_cols, *lookup_exprs)


def _explode_bits(rows: DataFrame, number: str, value: int, highest: int) -> DataFrame:
    """Emit one row per ``bit`` position, up to ``highest``, at which ``number`` has ``value``."""
    exploded = rows.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(highest))))
    return exploded.where(F.getbit(number, "bit") == value)


def _merge_partial_totals(partial_totals: DataFrame, count: Column) -> DataFrame:
    amount = total("amount")
    aggs = alias_columns(transaction_count=count, total_amount=amount)
    return partial_totals.groupBy(*_RESULT_KEY).agg(
        *aggs, safe_divide(amount, count).alias("average_amount")
    )
