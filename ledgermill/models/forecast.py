"""Forecasts of monthly spending per account and category.

The forecast is the median of the last twelve active months. Household spending is intermittent,
with many zero months and a few large ones, and the median minimizes absolute error.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions import dates, series
from ledgermill.functions.money import safe_divide, total
from ledgermill.keys import ACCOUNT_KEY
from ledgermill.operators.trends import fill_months
from ledgermill.relational import alias_columns


def compute_monthly_spend(ledger: DataFrame) -> DataFrame:
    """Sum positive debits for each account, category and ``month`` present in the ledger."""
    spent = total(F.greatest("debit", F.lit(0))).alias("spent")
    month = dates.month_start("txn_date").alias("month")
    return ledger.groupBy("account_id", "category", month).agg(spent)


def forecast(
    spend: DataFrame,
    first_month: date,
    horizon: int = 3,
    window: int = 12,
    min_history: int = 3,
) -> DataFrame:
    """Forecast ``horizon`` months starting at ``first_month``, using only earlier months."""
    start = F.lit(first_month.replace(day=1))
    history = fill_months(
        spend.where(F.col("month") < start), ACCOUNT_KEY, "category", ["spent"]
    )
    spent = F.col("spent")
    forecast_months = F.array(
        *(dates.month_label(F.add_months(start, offset)) for offset in range(horizon))
    )
    forecast_columns = {
        "history_months": F.size(spent),
        "last_month_spend": F.element_at(spent, -1),
        "forecast_spend": series.median(series.take_last(spent, window)).cast("double"),
    }
    return (
        history.withColumns(forecast_columns)
        .where((F.col("history_months") >= min_history) & (F.array_max(spent) > 0))
        .select(
            "account_id",
            "category",
            F.explode(forecast_months).alias("month_year"),
            *forecast_columns
        )
    )


def forecast_error(forecasts: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute the total absolute error of the forecast and of the last-month and zero baselines.

    Returns one row per category, plus an overall rollup row with a null category. A month is
    evaluated only for accounts that have rows in it.
    """
    actuals = spend.withColumn("month_year", dates.month_label("month"))
    evaluated = forecasts.join(actuals, ["account_id", "month_year"], "left_semi").join(
        actuals, ["account_id", "month_year", "category"], "left"
    )
    actual_spend = F.coalesce("spent", F.lit(0)).cast("double")
    error_metrics = alias_columns(
        forecast_count=F.count("*"),
        forecast_error=F.sum(F.abs(actual_spend - F.col("forecast_spend"))),
        last_month_error=F.sum(F.abs(actual_spend - F.col("last_month_spend"))),
        zero_error=F.sum(actual_spend),
    )
    relative_error = safe_divide(F.col("forecast_error"), F.col("last_month_error"))
    return (
        evaluated.rollup("category")
        .agg(*error_metrics)
        .withColumn("error_vs_last_month", relative_error)
    )
