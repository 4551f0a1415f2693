"""Match transfers between ledger rows, and derive income sources and linked accounts from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions import dates
from ledgermill.functions.money import safe_divide, total
from ledgermill.functions.text import extract
from ledgermill.operators.components import with_components
from ledgermill.operators.corrections import deduplicate_lines
from ledgermill.relational import alias_columns, skew_safe_join, union_by_name
from ledgermill.rules import EARNED_CATEGORIES
from ledgermill.sources.scratch import Scratch

MAX_DAYS_IN_TRANSIT = 3

# Captures a description's third slash-delimited field if it is twelve digits and not all zeros.
_REFERENCE_NO_PATTERN = r"\A[^/]*+/[^/]*+/(?!0{12})([0-9]{12})(?:/|\z)"


def extract_reference_numbers(ledger: DataFrame) -> DataFrame:
    """Deduplicate ledger lines and extract ``reference_no`` where present.

    The result is the ``lines`` input to the functions below.
    """
    with_reference = ledger.withColumn(
        "reference_no", extract(F.col("description"), _REFERENCE_NO_PATTERN)
    )
    return deduplicate_lines(with_reference).select(
        "txn_id",
        "account_id",
        "txn_date",
        "debit",
        "credit",
        "category",
        "reference_no",
    )


def match_transfers(lines: DataFrame, max_days: int = MAX_DAYS_IN_TRANSIT) -> DataFrame:
    """Match debits to credits one-to-one on reference number and amount.

    Rows are counted per key instead of self-joined, so a hot reference number is rejected as
    ambiguous without generating any candidate pairs.
    """
    legs = lines.withColumn("amount", F.greatest("debit", "credit")).where(
        "reference_no IS NOT NULL AND amount > 0 AND least(debit, credit) = 0"
    )
    aggs = {}
    for direction, side in (("out", "debit"), ("in", "credit")):
        has_amount = F.col(side) > 0
        aggs[f"{direction}_count"] = F.count_if(has_amount)
        for column in ("txn_id", "account_id", "txn_date"):
            aggs[f"{direction}_{column}"] = F.min(F.when(has_amount, F.col(column)))
    id_columns = ("out_txn_id", "in_txn_id", "out_account_id", "in_account_id")
    return (
        legs.groupBy("reference_no", "amount")
        .agg(*alias_columns(**aggs))
        .where("out_count = 1 AND in_count = 1")
        .withColumn("days_apart", F.datediff("in_txn_date", "out_txn_date"))
        .where(F.col("days_apart").between(0, max_days))
        .select(*id_columns, "reference_no", "amount", "days_apart")
    )


def income_sources(lines: DataFrame, transfers: DataFrame) -> DataFrame:
    """Sum each account's monthly credits by source: transferred, earned or other."""
    matched_credits = transfers.select(
        F.col("in_txn_id").alias("txn_id"), F.lit(True).alias("is_matched")
    )
    source = (
        F.when(F.col("is_matched"), "transferred")
        .when(F.col("category").isin(*EARNED_CATEGORIES), "earned")
        .otherwise("other")
    )
    source_totals = {
        f"{name}_credit": total(F.when(source == name, F.col("credit")))
        for name in ("earned", "transferred", "other")
    }
    return (
        lines.where("credit > 0")
        .join(matched_credits, "txn_id", "left")
        .groupBy("account_id", dates.month_label("txn_date").alias("month_year"))
        .agg(*alias_columns(**source_totals, total_credit=total("credit")))
        .withColumn(
            "earned_share", safe_divide(F.col("earned_credit"), F.col("total_credit"))
        )
    )


def group_linked_accounts(
    ledger: DataFrame, transfers: DataFrame, scratch: Scratch
) -> DataFrame:
    """Group accounts into connected components of the transfer graph and sum the transfers in each."""
    by_account_pair = transfers.groupBy(
        F.col("out_account_id").alias("node"), F.col("in_account_id").alias("neighbour")
    )
    edges = scratch.stage(by_account_pair.agg(F.sum("amount").alias("sent")))
    accounts = (
        union_by_name(
            ledger.select("account_id"),
            edges.select(F.col("node").alias("account_id"), "sent"),
        )
        .groupBy("account_id")
        .agg(F.sum("sent").alias("sent"))
    )
    account_components = with_components(accounts, "account_id", edges, scratch)
    component_stats = account_components.groupBy("component").agg(
        *alias_columns(
            group_id=F.min("account_id"),
            group_size=F.count("*"),
            internal_amount=total("sent"),
        )
    )
    return skew_safe_join(account_components, component_stats, ["component"]).drop(
        "component", "sent"
    )
