"""Machine learning jobs. Each publishes evaluation metrics or a summary alongside its result."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.models import categories, forecast, segments
from ledgermill.rules import OTHER
from ledgermill.sources.scratch import Scratch
from ledgermill.sources.warehouse import Warehouse


def suggest_categories(
    ledger: DataFrame, cutoff: date, warehouse: Warehouse
) -> DataFrame:
    """Train on the labelled rows before ``cutoff`` and suggest a category for all other rows.

    The model is saved to ``category_model`` so ``categories.suggest`` can score later batches. Its
    accuracy on the labelled rows on or after ``cutoff`` is published as ``suggestion_accuracy``.
    """
    is_training = (F.col("txn_date") < cutoff) & (F.col("category") != OTHER)
    warehouse.category_model.replace(categories.train(ledger.where(is_training)))
    scored = categories.suggest(
        ledger.where(~is_training), warehouse.category_model.read()
    )
    suggestions = warehouse.publish("category_suggestions", scored)
    warehouse.publish("suggestion_accuracy", categories.compute_accuracy(suggestions))
    return suggestions


def forecast_spend(
    ledger: DataFrame, first_month: date, warehouse: Warehouse
) -> DataFrame:
    """Forecast three months of spend, and publish ``forecast_error`` for months with actuals."""
    with Scratch(warehouse.spark) as scratch:
        monthly_spend = scratch.stage(forecast.compute_monthly_spend(ledger))
        forecasts = warehouse.publish(
            "spend_forecasts", forecast.forecast(monthly_spend, first_month)
        )
        warehouse.publish(
            "forecast_error", forecast.forecast_error(forecasts, monthly_spend)
        )
    return forecasts


def segment_accounts(ledger: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Segment the accounts, and publish each segment's size and mean as ``segment_profiles``."""
    with Scratch(warehouse.spark) as scratch:
        segmentation = segments.segment_accounts(ledger, scratch)
        warehouse.publish("segment_profiles", segmentation.segments)
        return warehouse.publish("account_segments", segmentation.accounts)
