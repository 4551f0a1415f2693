"""Spending report that combines summaries, trends and merchant profiles in one nested row per group."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.keys import ACCOUNT_KEY
from ledgermill.operators import merchants, summaries, trends
from ledgermill.relational import alias_columns, record, union_by_name
from ledgermill.rules import Settings
from ledgermill.sources.scratch import Scratch

ANALYSIS_ID_FORMAT = "%Y%m%d_%H%M%S"

_TEMPORAL_SECTIONS = ("period_summary", "weekday_analysis")

# Sections that hold a single struct. All others are arrays, sorted if they have sort keys below.
_SINGLE_ROW_SECTIONS = ("overview_stats", "financial_overview")
_SECTION_SORT_KEYS = {
    "period_summary": ("period_kind", "period_name"),
    "weekday_analysis": ("day_group",),
    "category_breakdown": ("rank_no",),
    "top_expenses": ("rank_no",),
    "category_trends": ("flow", "category"),
    "net_trends": ("category",),
    "category_summary": ("category",),
    "rank_categories": ("flow", "rank_no"),
    "merchant_profiles": ("rank_no",),
}


def spending_report(
    ledger: DataFrame,
    settings: Settings,
    run_time: datetime,
    scratch: Scratch,
    by: Sequence[str] = ACCOUNT_KEY,
) -> DataFrame:
    """Build one nested report row for each ``by`` group.

    The ledger is scanned four times: for subtotals (shared by eight sections), merchant visits,
    the overview and the top expenses. Medians need a fifth scan for very large groups. Every
    array is bounded by the number of calendar periods, the number of categories or a top-k limit.
    """
    subtotals = scratch.stage(summaries.compute_calendar_subtotals(ledger, by))
    category_series = scratch.stage(trends.build_category_series(subtotals, by))
    payments = merchants.select_merchant_visits(ledger, settings)
    visits = scratch.stage(payments.select(*merchants.VISIT_COLUMNS))
    sections = {
        "overview_stats": summaries.compute_overview(ledger, scratch, by, subtotals),
        "period_summary": summaries.period_summary(subtotals, by),
        "weekday_analysis": summaries.summarize_by_weekday(subtotals, by),
        "category_breakdown": summaries.category_breakdown(subtotals, by),
        "top_expenses": summaries.top_expenses(ledger, by),
        "category_trends": trends.build_trend_profiles(category_series, by),
        "net_trends": trends.build_net_profiles(category_series, by),
        "category_summary": trends.category_summary(category_series, by),
        "financial_overview": trends.financial_overview(category_series, by),
        "rank_categories": trends.select_top_categories(category_series, by),
        "merchant_profiles": merchants.merchant_profiles(visits, scratch, by),
        "merchant_concentration": merchants.compute_spend_concentration(visits, by),
    }
    section_rows = union_by_name(
        *(_to_section_structs(df, by, name) for name, df in sections.items())
    )
    categorical_sections = [
        name for name in sections if name not in ("overview_stats", *_TEMPORAL_SECTIONS)
    ]
    overview = F.col("overview_stats")
    report_columns = alias_columns(
        analysis_id=F.lit(run_time.strftime(ANALYSIS_ID_FORMAT)),
        time_period=record(start=overview["period_start"], end=overview["period_end"]),
        overview_stats=overview,
        temporal_analysis=F.struct(*_TEMPORAL_SECTIONS),
        categorical_analysis=F.struct(*categorical_sections),
    )
    reports = section_rows.groupBy(*by).agg(
        *(_collect_section(name).alias(name) for name in sections)
    )
    return reports.where(overview.isNotNull()).select(*by, *report_columns)


def extract_key_metrics(
    reports: DataFrame, by: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Return each report's key metrics as top-level columns and the full report as ``report_json``."""
    overview_fields = (
        "period_start",
        "period_end",
        "total_transactions",
        "total_spent",
        "total_received",
        "median_debit",
    )
    sections = F.col("categorical_analysis")
    day_groups = F.col("temporal_analysis.weekday_analysis")
    weekend = F.get(
        F.filter(day_groups, lambda group: group["day_group"] == "weekend"), 0
    )
    concentration = F.get(sections["merchant_concentration"], 0)
    profiles = sections["merchant_profiles"]
    report_struct = F.struct(
        *(column for column in reports.columns if column not in by)
    )
    metrics = alias_columns(
        weekend_spent=F.zeroifnull(weekend["debit_sum"]),
        savings_rate=sections["financial_overview"]["savings_rate"],
        top_expense_category=sections["financial_overview"]["top_expense_category"],
        total_unique_merchants=F.zeroifnull(concentration["total_unique_merchants"]),
        top_10_share=concentration["top_10_share"],
        top_expense_ids=sections["top_expenses"]["txn_id"],
        top_merchant=F.get(profiles["merchant_name"], 0),
        top_merchants=profiles["merchant_name"],
        top_merchant_medians=profiles["median_transaction"],
        report_json=F.to_json(report_struct, {"ignoreNullFields": "false"}),
    )
    overview_columns = (f"overview_stats.{name}" for name in overview_fields)
    return reports.select(*by, "analysis_id", *overview_columns, *metrics)


def _to_section_structs(df: DataFrame, by: Sequence[str], section: str) -> DataFrame:
    fields = [column for column in df.columns if column not in by]
    return df.select(*by, F.struct(*fields).alias(section))


def _collect_section(section: str) -> Column:
    if section in _SINGLE_ROW_SECTIONS:
        return F.first(section, ignorenulls=True)
    if section not in _SECTION_SORT_KEYS:
        return F.collect_list(section)
    # Elements may contain maps, which are not orderable, so compare only the sort keys.
    left_key, right_key = (
        ", ".join(f"{arg}.{field}" for field in _SECTION_SORT_KEYS[section])
        for arg in "ab"
    )
    comparator = f"(a, b) -> int(({left_key}) > ({right_key})) - int(({left_key}) < ({right_key}))"
    return F.expr(f"array_sort(collect_list({section}), {comparator})")
