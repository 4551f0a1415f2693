"""Exact medians of amounts, for groups of any size.

Spark's ``median`` holds all of a group's values in one task's memory, as doubles. This module
counts the groups first, and collects and sorts only the small ones. Medians of large groups are
located with two histograms, which are computed in parallel across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions import series
from ledgermill.functions.money import log_bucket
from ledgermill.relational import MAX_BROADCAST_KEYS, record, full_outer_join_all
from ledgermill.sources.scratch import Scratch

# A task buffers the lists of up to 128 groups before it falls back to sort-based aggregation.
MAX_LIST_ROWS = 20_000

MEDIAN_TYPE = "decimal(19,3)"

# Bins are log-scaled, so there are fewer than 90,000 in total, and the width of each is about
# 0.1% of its value.
_BINS_PER_LOG_UNIT = 1024


def aggregate_with_medians(
    df: DataFrame,
    keys: Sequence[str],
    amount_columns: Sequence[str],
    aggregates: Sequence[Column],
    scratch: Scratch,
    counts: DataFrame | None = None,
    max_list_rows: int = MAX_LIST_ROWS,
) -> DataFrame:
    """Compute ``df.groupBy(keys).agg(aggregates)``, plus ``median_<amount>`` per amount column.

    Keys and amounts must not be null. Group sizes are computed eagerly, from ``df`` or from
    ``counts``, its subtotals with a ``transaction_count`` column. Large groups need an extra pass.
    """
    if not keys:
        medians = _compute_histogram_medians(df, keys, amount_columns, scratch)
        return full_outer_join_all(keys, df.agg(*aggregates), medians)
    if counts is None:
        counts = df.withColumn("transaction_count", F.lit(1))
    # Groups are identified by hash. A collision at worst sends a small group to the histogram
    # method, which is also exact.
    group_hash = F.xxhash64(*keys).alias("group_hash")
    is_large = (F.sum("transaction_count") > max_list_rows).alias("is_large")
    large_groups = scratch.stage(
        counts.groupBy(group_hash).agg(is_large).where("is_large")
    )
    large_group_count = large_groups.count()
    if not large_group_count:
        return df.groupBy(*keys).agg(
            *aggregates, *_compute_list_medians(amount_columns, F.lit(True))
        )
    if large_group_count <= MAX_BROADCAST_KEYS:
        large_groups = F.broadcast(large_groups)
    flagged = df.select("*", group_hash).join(large_groups, "group_hash", "left")
    return full_outer_join_all(
        keys,
        flagged.groupBy(*keys).agg(
            *aggregates, *_compute_list_medians(amount_columns, F.isnull("is_large"))
        ),
        _compute_histogram_medians(
            flagged.where("is_large"), keys, amount_columns, scratch
        ),
    )


def _compute_list_medians(
    amount_columns: Sequence[str], is_small: Column
) -> list[Column]:
    value_lists = {
        amount: F.collect_list(F.when(is_small, F.col(amount)))
        for amount in amount_columns
    }
    return [
        series.median(value_lists[amount]).cast(MEDIAN_TYPE).alias(f"median_{amount}")
        for amount in value_lists
    ]


def _compute_histogram_medians(
    df: DataFrame, keys: Sequence[str], amount_columns: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Find the bins containing the two middle ranks, then average the values at those ranks."""
    group_keys = [*keys, "measure"]
    value, count = F.col("value"), F.col("count")
    measures = F.array(
        *(record(measure=amount, value=F.col(amount)) for amount in amount_columns)
    )
    value_counts = (
        df.select(*keys, F.inline(measures)).groupBy(*group_keys, value).count()
    )
    value_counts = scratch.stage(
        value_counts.withColumn("band", log_bucket(value, _BINS_PER_LOG_UNIT))
    )

    group_window = Window.partitionBy(*group_keys)
    middle_bins = (
        value_counts.groupBy(*group_keys, "band")
        .agg(F.sum(count).alias("count"))
        .withColumn("size", F.sum(count).over(group_window))
        .withColumn("before", F.sum(count).over(group_window.orderBy("band")) - count)
        .withColumn(
            "middle", F.expr("explode(array((size + 1) DIV 2, size DIV 2 + 1))")
        )
        .withColumn("place", F.expr("middle - before"))
        .where("place BETWEEN 1 AND count")
        .groupBy(*group_keys, "band")
        .agg(F.collect_list("place").alias("places"))
    )
    bin_window = Window.partitionBy(*group_keys, "band").orderBy(value)
    middle_values = (
        value_counts.join(middle_bins, [*group_keys, "band"])
        .withColumn("through", F.sum(count).over(bin_window))
        .withColumn("place", F.explode("places"))
        .where("place > through - count AND place <= through")
    )
    medians = (
        F.avg(F.when(F.col("measure") == amount, value))
        .cast(MEDIAN_TYPE)
        .alias(f"median_{amount}")
        for amount in amount_columns
    )
    return middle_values.groupBy(*keys).agg(*medians)
