"""Incremental monthly totals, updated per batch without rescanning the ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.money import TOTAL, total
from ledgermill.operators.summaries import monthly_totals
from ledgermill.relational import alias_columns, union_by_name
from ledgermill.sources.warehouse import Warehouse


def merge_batch(entries: DataFrame, batch_id: int, warehouse: Warehouse) -> bool:
    """Merge a batch of ledger rows into ``monthly_totals``; return False if already merged.

    Only accounts in the batch are updated, but all their months are recomputed, because a
    late-arriving row changes the running net of every later month. The batch ID is committed
    together with the totals.
    """
    table = warehouse.monthly_totals
    if table.has_batch(str(batch_id)):
        return False
    batch_totals = monthly_totals(entries).withColumn("last_batch", F.lit(batch_id))
    existing_totals = table.read(only=entries.select("account_id"))
    agg_exprs = alias_columns(
        transaction_count=F.sum("transaction_count"),
        debit_sum=total("debit_sum"),
        credit_sum=total("credit_sum"),
        last_batch=F.max("last_batch"),
    )
    # Both inputs have one row per account and month, so a single shuffle by account serves both
    # the aggregation and the window.
    by_month = (
        union_by_name(existing_totals, batch_totals)
        .repartition("account_id")
        .groupBy("account_id", "month_year")
    )
    running_window = Window.partitionBy("account_id").orderBy("month_year")
    running_net = (
        F.sum(F.expr("credit_sum - debit_sum")).over(running_window).cast(TOTAL)
    )
    table.upsert(
        by_month.agg(*agg_exprs).withColumn("running_net", running_net), str(batch_id)
    )
    return True
