"""Merchant analytics queries, per account and across all accounts."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators import estimates, market, merchants
from ledgermill.sources.config import load_settings
from ledgermill.sources.scratch import Scratch
from ledgermill.sources.tables import read_ledger


def merchant_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchant transactions with the merchant name."""
    ledger_columns = ("txn_date", "debit", "credit", "category")
    return _read_visits(spark, data_dir).select(
        "txn_id", "account_id", "merchant_name", *ledger_columns
    )


def merchant_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend statistics per account and merchant."""
    return merchants.compute_merchant_stats(*_stage_visits(spark, data_dir))


def merchant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile spend, consistency, monthly activity and visit patterns at each account's top 10 merchants."""
    return merchants.merchant_profiles(*_stage_visits(spark, data_dir)).drop(
        "monthly_spending"
    )


def top_merchant_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-filled monthly spend at each account's top 10 merchants."""
    return merchants.top_merchant_months(_read_visits(spark, data_dir))


def merchant_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intervals between visits per account and merchant."""
    return merchants.compute_visit_gaps(_read_visits(spark, data_dir))


def merchant_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each account's merchant spend that goes to its top merchants."""
    return merchants.compute_spend_concentration(_read_visits(spark, data_dir))


def merchant_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's top 10 merchants across all accounts, with account reach and rank change."""
    return market.build_leaderboard(_read_visits(spark, data_dir), Scratch(spark))


def uncategorized_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants that match no keyword, as candidates for new keywords."""
    settings = load_settings(spark, data_dir)
    visits = merchants.select_merchant_visits(read_ledger(spark, data_dir), settings)
    return market.uncategorized_merchants(visits, settings, Scratch(spark))


def merchant_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group misspelled and truncated merchant names under a canonical name."""
    return market.group_merchant_aliases(_read_visits(spark, data_dir), Scratch(spark))


def approx_distinct_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct merchant and paying account counts per month, per year and overall."""
    return estimates.estimate_distinct_merchants(_read_visits(spark, data_dir))


def _stage_visits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Scratch]:
    scratch = Scratch(spark)
    return (
        scratch.stage(_read_visits(spark, data_dir).select(*merchants.VISIT_COLUMNS)),
        scratch,
    )


def _read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchants.select_merchant_visits(
        read_ledger(spark, data_dir), load_settings(spark, data_dir)
    )
