"""Ledger totals and summary statistics by time period and category.

The ``by`` argument lists the grouping columns: the account by default, or ``GLOBAL_KEY`` for the
entire ledger. Aggregates cover all rows, so a credit contributes a zero to the debit statistics.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions import classify, dates
from ledgermill.functions.money import TOTAL, mean, safe_divide, total, turnover
from ledgermill.keys import ACCOUNT_KEY
from ledgermill.operators.medians import aggregate_with_medians
from ledgermill.relational import alias_columns, record, top_n_per_group
from ledgermill.rules import PERSONAL, Settings
from ledgermill.sources.scratch import Scratch

SIDES = ("debit", "credit")
FLOWS = {"expense": "debit", "income": "credit"}


def compute_subtotals(ledger: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the row count, earliest date, and debit and credit statistics per key.

    Each side gets a sum, a maximum and a count of positive amounts. The input can be ledger rows
    or finer-grained subtotals to roll up.
    """
    if "transaction_count" not in ledger.columns:
        row_subtotals = {"transaction_count": F.lit(1)}
        for side in SIDES:
            amount = F.col(side)
            row_subtotals |= {f"{side}_sum": amount, f"{side}_max": amount}
            row_subtotals[f"{side}_count"] = (amount > 0).cast("int")
        ledger = ledger.withColumns(row_subtotals)
    aggs = {
        "transaction_count": F.sum("transaction_count"),
        "txn_date": F.min("txn_date"),
    }
    for side in SIDES:
        for stat, agg_fn in (("sum", total), ("max", F.max), ("count", F.sum)):
            aggs[f"{side}_{stat}"] = agg_fn(f"{side}_{stat}")
    return ledger.groupBy(*keys).agg(*alias_columns(**aggs))


def compute_calendar_subtotals(
    ledger: DataFrame, by: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Pre-aggregate the ledger by category, month and day of the week.

    The result can replace the ledger in ``period_summary``, ``summarize_by_weekday``,
    ``category_breakdown`` and ``trends.build_category_series``, so they share a single scan.
    """
    month = dates.month_start("txn_date")
    weekday = F.weekday("txn_date")
    return compute_subtotals(
        ledger, *by, "category", *alias_columns(month=month, weekday=weekday)
    )


def compute_overview(
    ledger: DataFrame,
    scratch: Scratch,
    by: Sequence[str] = ACCOUNT_KEY,
    subtotals: DataFrame | None = None,
) -> DataFrame:
    """Compute the date range, row count, totals, and debit and credit statistics with exact medians.

    Passing precomputed ``subtotals`` saves one scan of the ledger.
    """
    aggs = {
        "period_start": F.min("txn_date"),
        "period_end": F.max("txn_date"),
        "total_transactions": F.count("*"),
        "total_spent": total("debit"),
        "total_received": total("credit"),
    }
    output_columns = [*by, *aggs]
    for side in SIDES:
        dispersion_aggs = {
            f"max_{side}": F.max(side),
            f"min_{side}": F.min(side),
            f"std_dev_{side}": F.stddev_samp(side),
        }
        aggs |= {f"average_{side}": mean(side), **dispersion_aggs}
        output_columns += [
            f"average_{side}",
            F.col(f"median_{side}").cast("double"),
            *dispersion_aggs,
        ]
    stats = aggregate_with_medians(
        ledger, by, SIDES, alias_columns(**aggs), scratch, subtotals
    )
    return stats.where("total_transactions > 0").select(*output_columns)


def totals(ledger: DataFrame, by: Sequence[str] = ACCOUNT_KEY) -> DataFrame:
    """Compute the count, sum and mean of debit and turnover. Empty input produces no rows."""
    aggs = alias_columns(
        transaction_count=F.count("*"),
        debit_sum=total("debit"),
        debit_mean=mean("debit"),
        turnover_sum=total(turnover()),
        turnover_mean=mean(turnover()),
    )
    return ledger.groupBy(*by).agg(*aggs).where("transaction_count > 0")


def compute_totals_by_field(
    ledger: DataFrame, fields: Mapping[str, Column], by: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Compute ``totals`` for each value of each field in a single pass."""
    group_structs = (
        record(group_field=name, group_value=value.cast("string"))
        for name, value in fields.items()
    )
    unpivoted = ledger.select(*by, *SIDES, F.inline(F.array(*group_structs)))
    return totals(unpivoted, [*by, "group_field", "group_value"])


def period_summary(ledger: DataFrame, by: Sequence[str] = ACCOUNT_KEY) -> DataFrame:
    """Compute totals, means, maxima and net amount for each year, quarter and month with data."""
    year = dates.year_label("unit")
    periods = F.array(
        record(period_kind="year", period_name=year),
        record(
            period_kind="quarter",
            period_name=F.concat(year, dates.quarter_label("unit")),
        ),
        record(period_kind="month", period_name=dates.month_label("unit")),
    )
    monthly_subtotals = compute_subtotals(
        ledger, *by, dates.month_start("txn_date").alias("unit")
    )
    exploded = monthly_subtotals.select("*", F.inline(periods))
    return _merge_subtotals(exploded, [*by, "period_kind", "period_name"]).withColumn(
        "net_amount", _net_amount()
    )


def summarize_by_weekday(
    ledger: DataFrame, by: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Compute totals and means per day of the week, plus ``weekend`` and ``weekday`` rollups."""
    day_name = F.col("unit")
    day_type = F.when(day_name.isin("Saturday", "Sunday"), "weekend").otherwise(
        "weekday"
    )
    day_subtotals = compute_subtotals(
        ledger, *by, dates.day_name("txn_date").alias("unit")
    )
    exploded = day_subtotals.withColumn(
        "day_group", F.explode(F.array(day_name, day_type))
    )
    return _merge_subtotals(exploded, [*by, "day_group"]).drop(
        "debit_max", "credit_max"
    )


def compute_daily_totals(
    ledger: DataFrame, by: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Compute debit and credit sums and means, and the net amount, for each day with data."""
    aggs = alias_columns(
        debit_sum=total("debit"),
        credit_sum=total("credit"),
        net_amount=(F.sum("credit") - F.sum("debit")).cast(TOTAL),
        debit_mean=mean("debit"),
        credit_mean=mean("credit"),
    )
    return ledger.groupBy(*by, "txn_date").agg(*aggs)


def monthly_totals(
    ledger: DataFrame, by: Sequence[str] = ACCOUNT_KEY, **extra_aggs: Column
) -> DataFrame:
    """Compute the row count, sums and any ``extra_aggs`` for each month with data.

    This also works on a streaming DataFrame.
    """
    with_month = ledger.withColumn("month_year", dates.month_label("txn_date"))
    aggs = alias_columns(
        debit_sum=total("debit"), credit_sum=total("credit"), **extra_aggs
    )
    return with_month.groupBy(*by, "month_year").agg(
        F.count("*").alias("transaction_count"), *aggs
    )


def category_breakdown(ledger: DataFrame, by: Sequence[str] = ACCOUNT_KEY) -> DataFrame:
    """Summarize spending for every category, ranked by total debit."""
    txn_count = F.col("transaction_count")
    debit_sum = F.col("debit_sum")
    category_totals = compute_subtotals(ledger, *by, "category").select(
        *by,
        "category",
        txn_count,
        debit_sum,
        safe_divide(debit_sum, txn_count).alias("debit_mean"),
    )
    rank_window = Window.partitionBy(*by).orderBy(F.desc("debit_sum"), "category")
    return category_totals.withColumn("rank_no", F.row_number().over(rank_window))


def top_expenses(
    ledger: DataFrame, by: Sequence[str] = ACCOUNT_KEY, count: int = 10
) -> DataFrame:
    """Return the largest debits per group, excluding personal payments.

    Rows with a zero debit may be included if a group has fewer than ``count`` positive debits.
    """
    non_personal = ledger.where(F.col("category") != PERSONAL)
    top_expenses = top_n_per_group(non_personal, by, [F.desc("debit"), "txn_id"], count)
    return top_expenses.select(
        *by, "rank_no", "txn_id", "txn_date", "description", "debit", "category"
    )


def select_non_personal_flows(ledger: DataFrame) -> DataFrame:
    """Unpivot positive, non-personal debits and credits into ``expense`` and ``income`` rows."""
    flows = F.array(
        *(record(flow=flow, amount=F.col(side)) for flow, side in FLOWS.items())
    )
    unpivoted = ledger.where(F.col("category") != PERSONAL).select("*", F.inline(flows))
    return unpivoted.where("amount > 0")


def compute_recurring_spend(
    ledger: DataFrame, settings: Settings, by: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Compute the share of each month's debits that matches a recurring-payment keyword."""
    flagged = ledger.withColumn(
        "recurs", classify.is_recurring(F.upper("description"), settings)
    )
    monthly_df = monthly_totals(
        flagged,
        by,
        recurring_count=F.count_if("recurs"),
        recurring_debit=total(F.expr("IF(recurs, debit, 0)")),
    )
    share = safe_divide(F.col("recurring_debit"), F.col("debit_sum")).alias(
        "recurring_share"
    )
    metric_columns = ("recurring_count", "recurring_debit", "debit_sum")
    return monthly_df.select(*by, "month_year", *metric_columns, share)


def _merge_subtotals(subtotals: DataFrame, keys: Sequence[str]) -> DataFrame:
    txn_count = F.sum("transaction_count")
    aggs = {"transaction_count": txn_count}
    for side in SIDES:
        amount = total(f"{side}_sum")
        aggs |= {
            f"{side}_sum": amount,
            f"{side}_mean": safe_divide(amount, txn_count),
            f"{side}_max": F.max(f"{side}_max"),
        }
    return subtotals.groupBy(*keys).agg(*alias_columns(**aggs))


def _net_amount() -> Column:
    return (F.col("credit_sum") - F.col("debit_sum")).cast(TOTAL)
