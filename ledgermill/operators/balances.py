"""Daily total balance of each account across its banks.

Balances change only on days with transactions, so the history is represented as intervals between
those days. Rows are reduced to one per bank and day before any window function, regardless of the
account's transaction volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions import classify, dates
from ledgermill.functions.money import TOTAL, safe_divide
from ledgermill.keys import POSITION_KEY
from ledgermill.relational import first_per_key, alias_columns
from ledgermill.rules import Settings


def compute_monthly_balances(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Compute each account's average, lowest and closing total balance per month.

    Covers the account's first transaction date through its last. Each bank's balance is
    forward-filled from its latest row, and is 0 before its first. A day counts as overdrawn if the
    balance at any one bank is negative.
    """
    month = F.col("month")
    total_balance = F.col("held")
    days = F.col("days")
    start_date = F.greatest("txn_date", month)
    end_date = F.least("until", F.last_day(month))
    months = F.sequence(
        dates.month_start("txn_date"), "until", F.expr("INTERVAL 1 MONTH")
    )
    metrics = alias_columns(
        day_count=F.sum(days).cast("int"),
        average_balance=safe_divide(F.sum(total_balance * days), F.sum(days)),
        lowest_balance=F.min(total_balance),
        lowest_date=F.min_by("first", F.struct(total_balance, "first")),
        closing_balance=F.max_by(total_balance, "first"),
        overdrawn_days=F.sum(F.when(F.col("is_overdrawn"), days).otherwise(0)).cast(
            "int"
        ),
    )
    return (
        _build_balance_intervals(ledger, settings)
        .withColumn("month", F.explode(months))
        .withColumns(
            {"first": start_date, "days": F.datediff(end_date, start_date) + 1}
        )
        .groupBy("account_id", dates.month_label(month).alias("month_year"))
        .agg(*metrics)
    )


def _build_balance_intervals(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Return the total balance (``held``) and overdraft flag from ``txn_date`` through ``until``."""
    with_bank = ledger.withColumn(
        "bank_name", classify.bank_name("document_id", settings)
    )
    latest_first = [F.desc(name) for name in (*POSITION_KEY, "txn_id")]
    daily_closing = first_per_key(
        with_bank, ["account_id", "bank_name", "txn_date"], latest_first
    )

    bank_window = Window.partitionBy("account_id", "bank_name").orderBy("txn_date")
    balance = F.col("balance")
    previous_balance = F.col("before")
    daily_deltas = alias_columns(
        change=F.sum(balance - previous_balance),
        newly_short=F.sum(
            (balance < 0).cast("int") - (previous_balance < 0).cast("int")
        ),
    )
    account_window = Window.partitionBy("account_id").orderBy("txn_date")
    interval_columns = alias_columns(
        until=F.coalesce(
            F.date_sub(F.lead("txn_date").over(account_window), 1), "txn_date"
        ),
        held=F.sum("change").over(account_window).cast(TOTAL),
        is_overdrawn=F.sum("newly_short").over(account_window) > 0,
    )
    return (
        daily_closing.repartition("account_id")
        .withColumn("before", F.zeroifnull(F.lag(balance).over(bank_window)))
        .groupBy("account_id", "txn_date")
        .agg(*daily_deltas)
        .select("account_id", "txn_date", *interval_columns)
    )
