"""Approximate aggregates across all accounts, using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions import dates
from ledgermill.relational import alias_columns

QUANTILES = {"p50_debit": 0.5, "p90_debit": 0.9, "p99_debit": 0.99}

_DISTINCT_ESTIMATE_KEYS = {
    "merchant_estimate": ("merchant_name",),
    "account_estimate": ("account_id",),
    "pair_estimate": ("account_id", "merchant_name"),
}


def estimate_debit_quantiles(ledger: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate debit quantiles per year and category. Values are observed debits, not interpolated."""
    estimates = F.percentile_approx(
        "debit", list(QUANTILES.values()), round(1 / rank_error)
    )
    quantiles = {name: estimates[index] for index, name in enumerate(QUANTILES)}
    return (
        ledger.where("debit > 0")
        .groupBy(F.year("txn_date").alias("txn_year"), "category")
        .agg(*alias_columns(debit_count=F.count("*"), **quantiles))
    )


def estimate_distinct_merchants(visits: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct merchants, accounts and account-merchant pairs by month, year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall counts.
    The default precision has a standard error below one percent.
    """
    sketches = {
        name: F.hll_sketch_agg(F.xxhash64(*columns), precision)
        for name, columns in _DISTINCT_ESTIMATE_KEYS.items()
    }
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg(name))
        for name in _DISTINCT_ESTIMATE_KEYS
    }
    periods = F.array(
        dates.month_label("month"), dates.year_label("month"), F.lit("all")
    )
    return (
        visits.groupBy(dates.month_start("txn_date").alias("month"))
        .agg(*alias_columns(transaction_count=F.count("*"), **sketches))
        .withColumn("period_name", F.explode(periods))
        .groupBy("period_name")
        .agg(*alias_columns(transaction_count=F.sum("transaction_count"), **estimates))
    )
