"""Queries for monthly trends by account and category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.keys import GLOBAL_KEY
from ledgermill.operators import trends
from ledgermill.sources.tables import read_ledger


def monthly_category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-filled monthly totals per category, with month-over-month growth."""
    return trends.compute_monthly_growth(_build_category_series(spark, data_dir))


def monthly_amount_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trend's zero-filled series as a JSON object mapping month to amount."""
    profiles = trends.build_trend_profiles(_build_category_series(spark, data_dir))
    amounts_json = F.to_json("monthly_amounts").alias("monthly_amounts")
    return profiles.select("account_id", "flow", "category", amounts_json)


def category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute level, peaks, direction, volatility and growth of expense and income per category."""
    return trends.build_trend_profiles(_build_category_series(spark, data_dir)).drop(
        "monthly_amounts"
    )


def category_trends_all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category trends for all accounts combined."""
    category_series = trends.build_category_series(
        read_ledger(spark, data_dir), GLOBAL_KEY
    )
    return trends.build_trend_profiles(category_series, GLOBAL_KEY).drop(
        "monthly_amounts"
    )


def banded_trend_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each category's recent trend direction, treating changes of up to 10% as stable."""
    return trends.classify_recent_trends(_build_category_series(spark, data_dir))


def monthly_net_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute income minus expense for each active category and month."""
    return trends.monthly_net(_build_category_series(spark, data_dir))


def net_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each category's net inflow or outflow and its stability over time."""
    return trends.build_net_profiles(_build_category_series(spark, data_dir)).drop(
        "monthly_net"
    )


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize expense and income per category, with counts and primary activity."""
    return trends.category_summary(_build_category_series(spark, data_dir))


def financial_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's income, expense, savings rate and financial health."""
    return trends.financial_overview(_build_category_series(spark, data_dir))


def rank_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top three income and expense categories with their trends."""
    top_categories = trends.select_top_categories(
        _build_category_series(spark, data_dir)
    )
    trend_columns = (
        "total_amount",
        "average_monthly",
        "peak_month",
        "trend_direction",
        "growth_rate",
    )
    return top_categories.select(
        "account_id", "flow", "rank_no", "category", *trend_columns
    )


def _build_category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.build_category_series(read_ledger(spark, data_dir))
