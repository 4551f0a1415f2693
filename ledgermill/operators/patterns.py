"""Detect recurring payments and unusually large debits.

Both aggregate the ledger by day before applying a window, so each window partition holds at most
one row per calendar day regardless of the account's volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions import classify
from ledgermill.functions.money import safe_divide
from ledgermill.functions.text import strip
from ledgermill.operators.corrections import deduplicate_lines
from ledgermill.relational import filter_without_pushdown, alias_columns, skew_safe_join
from ledgermill.rules import PERSONAL, Settings
from ledgermill.sources.scratch import Scratch


def monthly_payments(
    ledger: DataFrame,
    settings: Settings,
    min_days: int = 4,
    monthly_gap: tuple[int, int] = (26, 35),
    min_monthly_share: float = 0.75,
) -> DataFrame:
    """Find payees paid about once a month, and flag those that match a recurring keyword.

    A payee is identified by the description with its digits removed, since these vary between
    payments.
    """
    payee_key = ("account_id", "payee_text")
    description = F.upper("description")
    payments = ledger.where("debit > 0").withColumns(
        {
            "payee_text": strip(F.regexp_replace(description, "[0-9]+", "")),
            "has_keyword": classify.is_recurring(description, settings),
        }
    )
    previous_date = F.lag("txn_date").over(
        Window.partitionBy(*payee_key).orderBy("txn_date")
    )
    daily_payments = (
        filter_without_pushdown(payments, F.col("payee_text") != "")
        .groupBy(*payee_key, "txn_date")
        .agg(
            *alias_columns(
                amount=F.min_by("debit", "txn_id"), has_keyword=F.bool_or("has_keyword")
            )
        )
        .withColumn("gap", F.datediff("txn_date", previous_date))
    )
    aggs = alias_columns(
        payment_days=F.count("*"),
        first_date=F.min("txn_date"),
        last_date=F.max("txn_date"),
        last_amount=F.max_by("amount", "txn_date"),
        has_keyword=F.bool_or("has_keyword"),
        monthly_gaps=F.count_if(F.col("gap").between(*monthly_gap)),
    )
    payment_days = F.col("payment_days")
    is_monthly = (payment_days >= min_days) & (
        F.col("monthly_gaps") >= (payment_days - 1) * min_monthly_share
    )
    return (
        daily_payments.groupBy(*payee_key)
        .agg(*aggs)
        .where(is_monthly)
        .drop("monthly_gaps")
    )


def unusual_debits(
    ledger: DataFrame,
    scratch: Scratch,
    history_days: int = 90,
    min_history: int = 5,
    factor: int = 5,
) -> DataFrame:
    """Find debits above ``factor`` times the account's trailing mean debit in the same category.

    Personal payments and duplicates from reloads are excluded. The remaining debits are read twice,
    so they are staged.
    """
    daily_key = ("account_id", "category", "txn_date")
    debit_cols = ("txn_id", "account_id", "txn_date", "category", "debit")
    is_spending = (F.col("debit") > 0) & (F.col("category") != PERSONAL)
    debits = scratch.stage(
        deduplicate_lines(ledger).where(is_spending).select(*debit_cols)
    )
    trailing_window = (
        Window.partitionBy("account_id", "category")
        .orderBy(F.unix_date("txn_date"))
        .rangeBetween(-history_days, -1)
    )
    history_count = F.col("history_count")
    history_sum = F.col("history_sum")
    candidate_days = (
        debits.groupBy(*daily_key)
        .agg(
            *alias_columns(
                day_count=F.count("*"), day_sum=F.sum("debit"), day_max=F.max("debit")
            )
        )
        .withColumn("history_count", F.sum("day_count").over(trailing_window))
        .withColumn("history_sum", F.sum("day_sum").over(trailing_window))
        .where(
            (history_count >= min_history)
            & (F.col("day_max") * history_count > history_sum * factor)
        )
    )
    return (
        skew_safe_join(debits, candidate_days, daily_key)
        .where(F.col("debit") * history_count > history_sum * factor)
        .withColumn("history_mean", safe_divide(history_sum, history_count))
        .select(*debit_cols, history_count, "history_mean")
    )
