"""Skew-resistant DataFrame utilities for joins, ranking and repartitioning."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.text import collection_literal

MAX_BROADCAST_KEYS = 2_000_000

_NUM_WEIGHT_BUCKETS = 4096
# Bloom filter size in 64-bit words. With 10 million keys, the false positive rate is about 1 in 16.
_BLOOM_FILTER_WORDS = 1 << 20


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in ``rank_no``.

    Spark applies the limit in each task before the shuffle, so no single task receives all of a
    large group. With no grouping columns, this is a distributed top-k.
    """
    if not group_by:
        df = df.orderBy(*order_by).limit(n)
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_n_per_group(df, key, order_by, 1).drop("rank_no")


def rank_in_blocks(
    df: DataFrame,
    key: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    limit_col: str,
) -> DataFrame:
    """Rank each key's rows in ``rank_no``, up to the per-key limit in ``limit_col`` (null for none).

    ``block`` must be non-decreasing in ``order_by`` order. Blocks are counted first and then sorted
    independently, so no single task receives all of a large group. Blocks past the limit are never
    sorted.
    """
    df = df.withColumn("_block", block)
    block_size = F.col("_size")
    block_offsets = (
        df.groupBy(*key, "_block")
        .agg(*alias_columns(_size=F.count("*"), _limit=F.max(limit_col)))
        .withColumn(
            "_before",
            F.sum(block_size).over(Window.partitionBy(*key).orderBy("_block"))
            - block_size,
        )
        .where("_limit IS NULL OR _before < _limit")
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*key, "_block").orderBy(*order_by)
    )
    ranked = df.join(block_offsets, [*key, "_block"]).withColumn(
        "rank_no", F.col("_before") + local_rank
    )
    limited = ranked.where("_limit IS NULL OR rank_no <= _limit")
    return limited.drop("_block", "_size", "_limit", "_before")


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup aggregated by the join key, avoiding straggler tasks on hot keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. A lookup already partitioned by the key would skip its shuffle, so the key's hash is
    added to both sides as an extra join column to force one.
    """
    key_hash = F.xxhash64(*key)
    df = df.withColumn("_key_hash", key_hash)
    lookup = lookup.withColumn("_key_hash", key_hash)
    return df.join(lookup, ["_key_hash", *key], how).drop("_key_hash")


def find_new_rows(
    existing: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in ``existing``.

    The existing keys are first semi-joined to the batch. A small batch can be broadcast for that
    join, so the existing table is scanned but not shuffled, unlike with a plain anti join.
    """
    matched_keys = existing.select(*key).join(
        batch.select(*key), list(key), "left_semi"
    )
    return batch.join(matched_keys, list(key), "left_anti")


def prefilter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key: Sequence[str],
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Drop rows whose key is not in ``keys_df`` ahead of a join, without shuffling ``df``.

    The distinct keys are counted eagerly. Up to ``max_keys`` are broadcast as 8-byte hashes; above
    that, ``df`` is returned unfiltered. Either way, the downstream join determines the result.
    """
    hashes = keys_df.select(F.xxhash64(*key).alias("_wanted")).distinct()
    if hashes.count() > max_keys:
        return df
    return df.join(
        F.broadcast(hashes), F.xxhash64(*key) == F.col("_wanted"), "left_semi"
    )


def split_by_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    key: Sequence[str],
    num_words: int = _BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches, without shuffling it.

    The keys in ``keys_df`` are broadcast as a Bloom filter of at most ``num_words`` words. More
    keys do not grow it past that size; they only add false positives to the first DataFrame.
    """
    key_hash = F.xxhash64(*key)
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words))
    mask = bloom_bit_mask(key_hash)
    cast_keys = keys_df.select(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in key)
    )
    bloom = F.broadcast(
        cast_keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def bloom_bit_mask(key_hash: Column) -> Column:
    """Build a key's bit mask within its Bloom filter word from the lowest 18 bits of its hash."""
    mask = F.lit(0)
    for shift in (0, 6, 12):
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    return mask


def sparse_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Run an inner or left join where few rows match, shuffling only the possible matches."""
    candidates, unmatched = split_by_bloom_filter(df, lookup, key)
    joined = skew_safe_join(candidates, lookup, key, how)
    return union_by_name(joined, unmatched) if how in ("left", "left_anti") else joined


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Predicate pushdown moves ``where`` below the projections, inlining a derived column's full
    expression at every reference. A generator is not pushed down.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.lit([True])))).drop(
        "_kept"
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it has too few partitions for expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def repartition_by_weight(
    df: DataFrame, key: Sequence[str], weight: Column, target_weight: int
) -> DataFrame:
    """Balance partitions by weight, up to roughly ``target_weight`` each, while using all cores.

    Each partition covers one range of the cumulative weight. The cumulative sum is computed over a
    fixed number of hash buckets, whose totals are collected eagerly, so no task processes all rows.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(_NUM_WEIGHT_BUCKETS)).cast("int")
    bucket_weights = dict(df.groupBy(bucket).agg(F.sum(weight)).collect())
    *offsets, total_weight = accumulate(
        (bucket_weights.get(i, 0) for i in range(_NUM_WEIGHT_BUCKETS)), initial=0
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        -(-total_weight // target_weight), min(parallelism, len(bucket_weights)), 1
    )
    running_weight = F.sum(weight).over(Window.partitionBy(bucket).orderBy(*key))
    midpoint = (
        F.get(collection_literal(offsets, "array<bigint>"), bucket)
        + running_weight
        - weight / 2
    )
    assigned = df.withColumn(
        "_task", (midpoint * num_partitions / max(total_weight, 1)).cast("int")
    )
    return assigned.repartitionById(num_partitions, "_task").drop("_task")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def full_outer_join_all(key: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Full outer join DataFrames that have one row per key, in one shuffle. The key may be empty."""
    unioned = union_by_name(*dfs)
    value_cols = [name for name in unioned.columns if name not in key]
    return unioned.groupBy(*key).agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in value_cols)
    )


def record(**fields: Column | str) -> Column:
    """Build a struct with the given field names. Plain strings are treated as literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]
