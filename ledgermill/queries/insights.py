"""Queries for ledger audits, transfer matching and temporal patterns."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators import audit, balances, patterns, transfers
from ledgermill.sources.config import load_settings
from ledgermill.sources.scratch import Scratch
from ledgermill.sources.tables import read_ledger


def reconcile_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each statement against its running balance to find missing or misparsed lines."""
    return audit.reconcile_balances(read_ledger(spark, data_dir))


def statement_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months missing from each account's history at each bank."""
    return audit.find_coverage_gaps(
        read_ledger(spark, data_dir), load_settings(spark, data_dir)
    )


def monthly_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's monthly average, minimum and closing balance across its banks."""
    return balances.compute_monthly_balances(
        read_ledger(spark, data_dir), load_settings(spark, data_dir)
    )


def keyword_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each keyword matches and sets the category, to find dead or shadowed rules."""
    return audit.compute_keyword_coverage(
        read_ledger(spark, data_dir), load_settings(spark, data_dir)
    )


def match_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match transfer debits to their corresponding credits."""
    return transfers.match_transfers(
        transfers.extract_reference_numbers(read_ledger(spark, data_dir))
    )


def income_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's monthly credits, separating income from transfers and refunds."""
    transactions = Scratch(spark).stage(
        transfers.extract_reference_numbers(read_ledger(spark, data_dir))
    )
    return transfers.income_sources(
        transactions, transfers.match_transfers(transactions)
    )


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked by transfers, such as households."""
    ledger = read_ledger(spark, data_dir)
    transfer_pairs = transfers.match_transfers(
        transfers.extract_reference_numbers(ledger)
    )
    return transfers.group_linked_accounts(ledger, transfer_pairs, Scratch(spark))


def detect_monthly_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monthly recurring payments from their dates and flag those matched by keywords."""
    return patterns.monthly_payments(
        read_ledger(spark, data_dir), load_settings(spark, data_dir)
    )


def unusual_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect debits far above the account's recent spend in the same category."""
    return patterns.unusual_debits(read_ledger(spark, data_dir), Scratch(spark))
