"""Streaming aggregations over ledger entries.

Spark's state store counts each row exactly once. There is no watermark because statements can
arrive arbitrarily late. Each micro-batch upserts the complete aggregate for every changed key, so
the upsert is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgermill.functions import classify
from ledgermill.keys import POSITION_KEY
from ledgermill.operators.summaries import monthly_totals
from ledgermill.relational import alias_columns
from ledgermill.rules import Settings
from ledgermill.sources.warehouse import Warehouse
from ledgermill.streaming.inbox import for_each_batch


def track_category_totals(
    entries_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert totals per account, month and category into ``category_totals``."""
    totals_df = monthly_totals(
        entries_df, ["account_id", "category"], debit_max=F.max("debit")
    )
    checkpoint_path = warehouse.progress_path("category_totals")
    return for_each_batch(
        totals_df, warehouse.category_totals.upsert, checkpoint_path
    ).outputMode("update")


def track_balances(
    entries_df: DataFrame, settings: Settings, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert ``latest_balances``, choosing the latest row by transaction date, not arrival time."""
    bank_name = classify.bank_name("document_id", settings).alias("bank_name")
    latest_entry = F.max(F.struct("txn_date", *POSITION_KEY, "txn_id", "balance"))
    balances_df = (
        entries_df.groupBy("account_id", bank_name)
        .agg(*alias_columns(latest=latest_entry, transaction_count=F.count("*")))
        .select("account_id", "bank_name", "latest.*", "transaction_count")
    )
    checkpoint_path = warehouse.progress_path("latest_balances")
    return for_each_batch(
        balances_df, warehouse.latest_balances.upsert, checkpoint_path
    ).outputMode("update")
