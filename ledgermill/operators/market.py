"""Merchant analytics across all accounts, on the output of ``merchants.select_merchant_visits``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions import classify, dates
from ledgermill.functions.money import safe_divide, total
from ledgermill.operators.components import with_components
from ledgermill.relational import (
    filter_without_pushdown,
    alias_columns,
    skew_safe_join,
    top_n_per_group,
    ensure_min_parallelism,
)
from ledgermill.rules import OTHER, Settings
from ledgermill.sources.scratch import Scratch

# Shorter names are too often one edit apart by chance to be treated as misspellings.
MIN_ALIAS_LENGTH = 8

_DIGEST_LENGTH = 64
_BLOCK_LENGTH = 512


def build_leaderboard(
    visits: DataFrame, scratch: Scratch, top_n: int = 10
) -> DataFrame:
    """Return each month's top merchants by spend, with account count, share and prior-month rank.

    Avoids a full sort of each month: a top merchant's previous rank, however low, is computed by
    counting the merchants that ranked at or above it in the previous month.
    """
    month = dates.month_start("txn_date").alias("month")
    aggregates = alias_columns(
        total_spent=total("debit"),
        transaction_count=F.count("*"),
        account_count=F.count_distinct("account_id"),
    )
    merchant_totals = scratch.stage(
        visits.groupBy(month, "merchant_name").agg(*aggregates)
    )
    top_merchants = top_n_per_group(
        merchant_totals, ["month"], [F.desc("total_spent"), "merchant_name"], top_n
    )
    monthly_totals = merchant_totals.groupBy("month").agg(
        F.sum("total_spent").alias("month_spent")
    )
    return (
        top_merchants.join(monthly_totals, "month")
        .join(
            _compute_previous_ranks(merchant_totals, top_merchants),
            ["month", "merchant_name"],
            "left",
        )
        .select(
            dates.month_label("month").alias("month_year"),
            "rank_no",
            "merchant_name",
            "total_spent",
            "transaction_count",
            "account_count",
            (safe_divide(F.col("total_spent"), F.col("month_spent")) * 100).alias(
                "spend_share"
            ),
            "previous_rank",
        )
    )


def uncategorized_merchants(
    visits: DataFrame, settings: Settings, scratch: Scratch
) -> DataFrame:
    """Return named merchants that match no keyword, with their most common user-assigned category."""
    classified = visits.withColumn(
        "by_rule", classify.category(F.upper("description"), settings)
    )
    unmatched = filter_without_pushdown(
        classified, (F.col("by_rule") == OTHER) & (F.col("merchant_name") != "")
    )
    unmatched = scratch.stage(
        unmatched.select("merchant_name", "account_id", "category", "debit")
    )
    aggregates = alias_columns(
        transaction_count=F.count("*"),
        account_count=F.count_distinct("account_id"),
        debit_sum=total("debit"),
    )
    category_counts = (
        unmatched.where(F.col("category") != OTHER)
        .groupBy("merchant_name", "category")
        .count()
    )
    top_categories = category_counts.groupBy("merchant_name").agg(
        F.min_by("category", F.struct(-F.col("count"), "category")).alias(
            "usual_category"
        ),
        F.max("count").alias("usual_count"),
    )
    merchant_totals = unmatched.groupBy("merchant_name").agg(*aggregates)
    return merchant_totals.join(top_categories, "merchant_name", "left").fillna(
        {"usual_count": 0}
    )


def group_merchant_aliases(
    visits: DataFrame, scratch: Scratch, min_length: int = MIN_ALIAS_LENGTH
) -> DataFrame:
    """Cluster names connected by single-character edits, using the most frequent as canonical."""
    aggregates = alias_columns(transaction_count=F.count("*"), spent=F.sum("debit"))
    names = visits.groupBy("merchant_name").agg(*aggregates)
    names = scratch.stage(
        names.withColumn("node", _shorten_key(F.col("merchant_name")))
    )
    edges = _build_one_edit_edges(ensure_min_parallelism(names), min_length)
    clustered_names = with_components(names, "node", edges, scratch)
    frequency_order = F.struct(-F.col("transaction_count"), "merchant_name")
    clusters = clustered_names.groupBy("component").agg(
        F.min_by("merchant_name", frequency_order).alias("canonical_name"),
        *alias_columns(group_size=F.count("*"), group_spent=total("spent")),
    )
    return skew_safe_join(clustered_names, clusters, ["component"]).drop(
        "component", "node", "spent"
    )


def _compute_previous_ranks(
    merchant_totals: DataFrame, top_merchants: DataFrame
) -> DataFrame:
    sort_key = F.struct((-F.col("total_spent")).alias("shortfall"), "merchant_name")
    previous_month = merchant_totals.select(
        F.add_months("month", 1).alias("month"),
        "merchant_name",
        sort_key.alias("standing"),
    )
    # Both broadcasts hold only a few rows per calendar month, regardless of ledger size.
    top_merchant_history = previous_month.join(
        F.broadcast(top_merchants), ["month", "merchant_name"], "left_semi"
    )
    thresholds = top_merchant_history.withColumnRenamed("standing", "mark")
    return (
        previous_month.drop("merchant_name")
        .join(F.broadcast(thresholds), "month")
        .where("standing <= mark")
        .groupBy("month", "merchant_name")
        .agg(F.count("*").alias("previous_rank"))
    )


def _build_one_edit_edges(names: DataFrame, min_length: int) -> DataFrame:
    """Build enough edges to connect all names at edit distance 1, without pairwise comparison.

    Each name is expanded into wildcard patterns, with the wildcard replacing a character or
    inserted at any position. Two names are one edit apart if and only if they share a pattern, so
    linking each name to the pattern's minimum node connects them all. A pattern matches at most one
    name per character of the alphabet, so window partitions stay bounded as the data grows.
    """
    # Split long names into blocks and reduce the text outside the wildcard's block to one digest.
    # Otherwise the cost would be quadratic in the name length.
    blocks = (
        names.where(F.length("merchant_name") >= min_length)
        .withColumn("covered", F.explode(F.lit([0, 1])))
        .withColumn("last_place", F.expr("length(merchant_name) - covered"))
        .withColumn(
            "start", F.expr(f"explode(sequence(0, last_place, {_BLOCK_LENGTH}))")
        )
        .withColumn("width", F.col("covered") + (_BLOCK_LENGTH - 1))
        .withColumn("inside", F.expr("substring(merchant_name, start + 1, width)"))
        .withColumn(
            "outside",
            _shorten_key(F.expr("overlay(merchant_name, '', start + 1, width)")),
        )
    )
    positions = F.expr(
        f"sequence(start, least(last_place, start + {_BLOCK_LENGTH - 1}))"
    )
    block_remainder = _shorten_key(
        F.expr("overlay(inside, '', place - start + 1, covered)")
    )
    patterns = blocks.withColumn("place", F.explode(positions)).withColumn(
        "rest", block_remainder
    )
    min_node = F.min("node").over(Window.partitionBy("place", "outside", "rest"))
    return patterns.select("node", min_node.alias("neighbour"))


def _shorten_key(text: Column) -> Column:
    """Return the text if it is shorter than a SHA-256 hex digest, otherwise its digest."""
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )
