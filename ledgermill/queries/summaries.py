"""Queries for account summaries, the spending report that combines them, and exports."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.keys import ACCOUNT_KEY, GLOBAL_KEY
from ledgermill.operators import estimates, report, summaries
from ledgermill.plans import outputs
from ledgermill.relational import full_outer_join_all, union_by_name
from ledgermill.sources.config import load_settings
from ledgermill.sources.scratch import Scratch
from ledgermill.sources.tables import read_ledger
from ledgermill.sources.warehouse import Warehouse


def overview_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's date range, row count, and debit and credit distributions."""
    return summaries.compute_overview(read_ledger(spark, data_dir), Scratch(spark))


def overview_all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overview statistics for all accounts combined, with exact medians."""
    ledger = read_ledger(spark, data_dir)
    account_count_df = ledger.agg(F.count_distinct("account_id").alias("account_count"))
    overview = summaries.compute_overview(ledger, Scratch(spark), GLOBAL_KEY)
    return full_outer_join_all(GLOBAL_KEY, account_count_df, overview).where(
        "account_count > 0"
    )


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's yearly, quarterly and monthly totals, means, maxima and net."""
    return summaries.period_summary(read_ledger(spark, data_dir))


def weekday_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account by day of week and compare weekends with weekdays."""
    return summaries.summarize_by_weekday(read_ledger(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's debit, credit and net totals for every day with transactions."""
    return summaries.compute_daily_totals(read_ledger(spark, data_dir))


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's categories by total debit."""
    return summaries.category_breakdown(read_ledger(spark, data_dir))


def top_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's 10 largest debits, excluding personal payments."""
    return summaries.top_expenses(read_ledger(spark, data_dir))


def non_personal_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger as expense and income flows, excluding personal payments."""
    flows = summaries.select_non_personal_flows(read_ledger(spark, data_dir))
    return flows.select(
        "txn_id", "flow", "account_id", "txn_date", "category", "amount"
    )


def recurring_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each account's monthly debits that goes to recurring payments."""
    return summaries.compute_recurring_spend(
        read_ledger(spark, data_dir), load_settings(spark, data_dir)
    )


def approx_debit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate debit quantiles per year and category across all accounts."""
    return estimates.estimate_debit_quantiles(read_ledger(spark, data_dir))


def spending_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each account's report for the first half of 2025; return its key metrics and JSON."""
    detail_columns = ("median_debit", "weekend_spent", "top_10_share")
    list_columns = ("top_expense_ids", "top_merchants", "top_merchant_medians")
    return _build_half_year_headlines(spark, data_dir, ACCOUNT_KEY).drop(
        *detail_columns, *list_columns
    )


def spending_report_all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the half-year report for all accounts combined; return its key metrics and JSON."""
    return _build_half_year_headlines(spark, data_dir, GLOBAL_KEY).drop("top_merchant")


def export_transactions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as monthly and combined JSON, then read back and total each export."""
    exports = outputs.export_json(
        read_ledger(spark, data_dir), Warehouse.temporary(spark)
    )
    exported_rows = union_by_name(
        *(df.withColumn("export_kind", F.lit(kind)) for kind, df in exports.items())
    )
    group_keys = ("export_kind", "account_id")
    return summaries.monthly_totals(
        exported_rows, group_keys, description_chars=F.sum(F.length("description"))
    )


def _build_half_year_headlines(
    spark: SparkSession, data_dir: str, by: Sequence[str]
) -> DataFrame:
    reports = outputs.write_reports(
        read_ledger(spark, data_dir),
        load_settings(spark, data_dir),
        Warehouse.temporary(spark),
        run_time=datetime.now(UTC),
        date_from="2025-01-01",
        date_to="2025-06-31",
        by=by,
    )
    return report.extract_key_metrics(reports, by)
