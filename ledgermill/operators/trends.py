"""Monthly expense and income trends by category.

``build_category_series`` scans the ledger once and returns one row of monthly arrays per ``by``
group and category. The trend functions start from those rows and need no further shuffle. The
ledger is pre-aggregated by month before it is partitioned by group, so each group sends at most
categories * months rows to a task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions import dates, series
from ledgermill.functions.money import TOTAL, label_by_sign, safe_divide, total
from ledgermill.keys import ACCOUNT_KEY
from ledgermill.operators.summaries import FLOWS, compute_subtotals
from ledgermill.relational import alias_columns, record, top_n_per_group
from ledgermill.rules import PERSONAL


def fill_months(
    cells: DataFrame,
    by: Sequence[str],
    key: str,
    amounts: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Collect sums per group, key and ``month`` into one row of arrays per group and key.

    ``months`` holds the labels of all months in the group. Each amount column becomes a
    zero-filled array aligned with it. Months with no data anywhere in the group are omitted.
    """
    cells = cells.withColumn("month", dates.month_label("month"))
    group_months = F.collect_set("month").over(Window.partitionBy(*by))
    amounts_by_month = {
        amount: F.map_from_entries(F.collect_list(F.struct("month", amount)))
        for amount in amounts
    }
    aggregated = (
        cells.withColumn("months", group_months)
        .groupBy(*by, key)
        .agg(
            *alias_columns(
                months=F.sort_array(F.first("months")), **amounts_by_month, **extra_aggs
            )
        )
    )
    months = F.col("months")
    return aggregated.withColumns(
        {name: series.fill_missing_months(months, F.col(name)) for name in amounts}
    )


def build_category_series(
    ledger: DataFrame, by: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Build one row per group and category with ``months``, ``expense`` and ``income`` arrays.

    ``<flow>_count`` counts the rows with a positive amount, and is always 0 for personal payments.
    ``<flow>_active`` marks the flows that have a trend: the category's total is non-zero, and
    ``<flow>_count`` is positive for at least one category in the group.
    """
    is_non_personal = F.col("category") != PERSONAL
    sums = {flow: F.col(f"{side}_sum") for flow, side in FLOWS.items()}
    counts = {
        f"{flow}_count": F.when(is_non_personal, F.col(f"{side}_count")).otherwise(0)
        for flow, side in FLOWS.items()
    }
    subtotals = compute_subtotals(
        ledger, *by, "category", dates.month_start("txn_date").alias("month")
    )
    monthly_flows = subtotals.select(
        *by, "category", "month", *alias_columns(**sums, **counts)
    )
    aggs = {name: F.sum(name) for name in counts}
    aggs |= {f"{flow}_total": total(flow) for flow in FLOWS}
    group_window = Window.partitionBy(*by)
    active_flags = {
        f"{flow}_active": (F.max(f"{flow}_count").over(group_window) > 0)
        & (F.col(f"{flow}_total") != 0)
        for flow in FLOWS
    }
    return fill_months(monthly_flows, by, "category", list(FLOWS), **aggs).withColumns(
        active_flags
    )


def compute_monthly_growth(
    category_series: DataFrame, by: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Return one row per category and month with totals and month-over-month growth."""
    return explode_months(
        category_series,
        [*by, "category"],
        debit_sum=F.col("expense"),
        credit_sum=F.col("income"),
        debit_growth=series.growth(F.col("expense")),
        credit_growth=series.growth(F.col("income")),
    )


def build_trend_profiles(
    category_series: DataFrame, by: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Compute averages, extremes, direction, volatility and growth per category and active flow."""
    return _select_active_flows(category_series).select(
        *by, "flow", "category", *_trend_profile_columns()
    )


def classify_recent_trends(
    category_series: DataFrame, by: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Classify the trend over the last three months, treating changes of up to 10% as stable."""
    months = series.take_last(F.col("months"))
    amounts = series.take_last(F.col("amounts"))
    first_amount = F.element_at(amounts, 1)
    last_amount = F.element_at(amounts, -1)
    trend_columns = alias_columns(
        from_month=F.element_at(months, 1),
        from_amount=first_amount,
        to_month=F.element_at(months, -1),
        to_amount=last_amount,
        trend_direction=series.trend_direction_with_tolerance(
            first_amount, last_amount
        ),
    )
    return _select_active_flows(category_series).select(
        *by, "flow", "category", *trend_columns
    )


def select_top_categories(
    category_series: DataFrame, by: Sequence[str] = ACCOUNT_KEY, count: int = 3
) -> DataFrame:
    """Return the trend profiles of the top ``count`` categories per flow, ranked by total amount."""
    order = [F.desc("total_amount"), "category"]
    top_categories = top_n_per_group(
        _select_active_flows(category_series), [*by, "flow"], order, count
    )
    return top_categories.select(
        *by, "flow", "rank_no", "category", *_trend_profile_columns()
    )


def monthly_net(
    category_series: DataFrame, by: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Compute income minus expense per active category and month. Inactive flows count as 0."""
    return explode_months(
        _select_active_categories(category_series),
        [*by, "category"],
        income_amount=F.col("income"),
        expense_amount=F.col("expense"),
        net_amount=F.col("net"),
    )


def build_net_profiles(
    category_series: DataFrame, by: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Compute each active category's net total, type, monthly average and volatility."""
    net = F.col("net")
    profile_columns = alias_columns(
        total_net=F.col("net_total"),
        net_category_type=_category_type(),
        average_monthly_net=safe_divide(F.col("net_total"), F.size("months")),
        net_volatility=series.volatility(net),
        monthly_net=F.map_from_arrays("months", net),
    )
    return _select_active_categories(category_series).select(
        *by, "category", *profile_columns
    )


def category_summary(
    category_series: DataFrame, by: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Summarize expense and income in one row per active category."""
    expense_count = F.col("expense_count")
    income_count = F.col("income_count")
    directions = {
        f"{flow}_trend_direction": F.when(
            F.col(f"{flow}_active"), series.direction(F.col(flow))
        ).otherwise("N/A")
        for flow in FLOWS
    }
    activity = F.when(income_count > expense_count, "income").when(
        expense_count > 0, "expense"
    )
    summary_columns = alias_columns(
        total_expense_amount=F.col("expense_total"),
        total_income_amount=F.col("income_total"),
        net_amount=F.col("net_total"),
        category_type=_category_type(),
        expense_transaction_count=expense_count,
        income_transaction_count=income_count,
        total_transaction_count=expense_count + income_count,
        has_expense=expense_count > 0,
        has_income=income_count > 0,
        **directions,
        primary_activity=activity.otherwise("inactive"),
    )
    return _select_active_categories(category_series).select(
        *by, "category", *summary_columns
    )


def financial_overview(
    category_series: DataFrame, by: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Compute income, expense, savings rate and financial health per group.

    Every credit counts as income.
    """
    aggs = {"category_count": F.count("*")}
    for flow in FLOWS:
        amount = F.when(F.col(f"{flow}_active"), F.col(f"{flow}_total"))
        sort_key = F.when(F.isnotnull(amount), F.struct(-amount, "category"))
        aggs |= {
            f"total_{flow}": total(amount),
            f"{flow}_categories_count": F.count(amount),
            f"top_{flow}_category": F.min_by("category", sort_key),
        }
    income = F.col("total_income")
    expense = F.col("total_expense")
    net = (income - expense).cast(TOTAL)
    health_metrics = alias_columns(
        savings_rate=F.when(income > 0, safe_divide(net * 100, income)).otherwise(0.0),
        income_vs_expense_ratio=F.when(
            expense > 0, safe_divide(income, expense)
        ).otherwise(0.0),
        overall_financial_health=label_by_sign(net, "positive", "negative", "balanced"),
    )
    group_totals = (
        category_series.groupBy(*by)
        .agg(*alias_columns(**aggs))
        .where("category_count > 0")
    )
    return group_totals.select(
        *by,
        income,
        expense,
        net.alias("net_balance"),
        "income_categories_count",
        "expense_categories_count",
        *health_metrics,
        "top_income_category",
        "top_expense_category",
    )


def explode_months(df: DataFrame, keys: Sequence[str], **arrays: Column) -> DataFrame:
    """Explode arrays aligned with ``months`` into one row per ``month_year``."""
    aligned = df.select(*keys, *alias_columns(month_year=F.col("months"), **arrays))
    return aligned.select(*keys, F.inline(F.arrays_zip("month_year", *arrays)))


def _trend_profile_columns() -> list[Column]:
    months = F.col("months")
    amounts = F.col("amounts")
    total_amount = F.col("total_amount")
    return alias_columns(
        total_amount=total_amount,
        average_monthly=safe_divide(total_amount, F.size(months)),
        peak_month=series.peak_month(months, amounts),
        peak_amount=F.array_max(amounts),
        lowest_month=series.lowest_month(months, amounts),
        lowest_amount=F.array_min(amounts),
        trend_direction=series.direction(amounts),
        volatility=series.volatility(amounts),
        growth_rate=series.growth_rate(amounts),
        recent_3_month_avg=series.mean(series.take_last(amounts)),
        monthly_amounts=F.map_from_arrays(months, amounts),
    )


def _select_active_flows(category_series: DataFrame) -> DataFrame:
    flows = (
        record(
            flow=flow,
            is_active=F.col(f"{flow}_active"),
            total_amount=F.col(f"{flow}_total"),
            amounts=F.col(flow),
        )
        for flow in FLOWS
    )
    return category_series.select("*", F.inline(F.array(*flows))).where("is_active")


def _select_active_categories(category_series: DataFrame) -> DataFrame:
    """Keep categories with an active flow, zero out any inactive flow, and add the net columns."""
    zero = F.lit(0).cast(TOTAL)
    masked_columns = {}
    for flow in FLOWS:
        is_active = F.col(f"{flow}_active")
        zeros = F.array_repeat(zero, F.size("months"))
        masked_columns[flow] = F.when(is_active, F.col(flow)).otherwise(zeros)
        masked_columns[f"{flow}_total"] = F.when(
            is_active, F.col(f"{flow}_total")
        ).otherwise(zero)
    net_columns = {
        "net": F.zip_with(
            "income", "expense", lambda income, expense: (income - expense).cast(TOTAL)
        ),
        "net_total": (F.col("income_total") - F.col("expense_total")).cast(TOTAL),
    }
    active_categories = category_series.where("expense_active OR income_active")
    return active_categories.withColumns(masked_columns).withColumns(net_columns)


def _category_type() -> Column:
    return label_by_sign(
        F.col("net_total"), "income_generating", "expense_category", "balanced"
    )
