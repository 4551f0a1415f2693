"""Queries that enrich ledger rows with fields parsed from their descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions import classify
from ledgermill.operators import enrich
from ledgermill.relational import ensure_min_parallelism
from ledgermill.sources.config import load_settings
from ledgermill.sources.tables import read_ledger

_RECIPIENT_COLUMNS = ("transaction_id", "recipient_name", "recipient_bank")


def detect_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each transaction by payment method."""
    method = classify.payment_method(F.upper("description"))
    return read_ledger(spark, data_dir).select("txn_id", method.alias("payment_method"))


def categorize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each transaction using the configured keyword lists."""
    category = classify.category(F.upper("description"), load_settings(spark, data_dir))
    return read_ledger(spark, data_dir).select(
        "txn_id", category.alias("transaction_category")
    )


def upi_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each UPI payment's counterparty and classify it as a merchant or a person."""
    personal_keywords = load_settings(spark, data_dir).personal_keywords
    payments = enrich.parse_upi_lines(read_ledger(spark, data_dir), personal_keywords)
    return payments.select("txn_id", "details_source", "send_to", *_RECIPIENT_COLUMNS)


def transfer_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the channel, reference number and counterparty of each bank transfer."""
    transfers = enrich.parse_transfer_lines(read_ledger(spark, data_dir))
    return transfers.select(
        "txn_id", "details_source", "banking_type", *_RECIPIENT_COLUMNS
    )


def atm_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ATM and location of each cash withdrawal."""
    atm_columns = ("atm_name", "terminal_id", "reference_id", "atm_location")
    return enrich.parse_atm_lines(read_ledger(spark, data_dir)).select(
        "txn_id", "is_complete", *atm_columns
    )


def cheque_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the number and bank of each cheque."""
    cheques = enrich.parse_cheque_lines(read_ledger(spark, data_dir))
    return cheques.select("txn_id", "cheque_number", "cheque_bank")


def counterparty_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all counterparty fields for every transaction type; null if there is none."""
    personal_keywords = load_settings(spark, data_dir).personal_keywords
    enriched = enrich.with_counterparty(read_ledger(spark, data_dir), personal_keywords)
    return enriched.select("txn_id", "counterparty.*")


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns derived from each transaction's date, description and amounts."""
    input_columns = ("txn_date", "description", "debit", "credit")
    transactions = read_ledger(spark, data_dir).select(
        "txn_id", "account_id", *input_columns
    )
    enriched = enrich.enrich(
        ensure_min_parallelism(transactions), load_settings(spark, data_dir)
    )
    return enrich.flatten_counterparty(enriched).drop(*input_columns)
