"""Machine learning jobs, trained on data before July 2025 and evaluated on later data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgermill.plans import learning
from ledgermill.sources.tables import read_ledger
from ledgermill.sources.warehouse import Warehouse

_TRAINING_CUTOFF = date(2025, 7, 1)


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every uncategorized or post-cutoff transaction."""
    ledger = read_ledger(spark, data_dir)
    return learning.suggest_categories(
        ledger, _TRAINING_CUTOFF, Warehouse.temporary(spark)
    )


def forecast_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each account's spend per category for July, August and September 2025."""
    ledger = read_ledger(spark, data_dir)
    return learning.forecast_spend(ledger, _TRAINING_CUTOFF, Warehouse.temporary(spark))


def segment_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a segment based on its spending mix."""
    return learning.segment_accounts(
        read_ledger(spark, data_dir), Warehouse.temporary(spark)
    )
