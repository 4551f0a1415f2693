"""Merchant spending metrics, grouped by account by default.

All functions but the first take the output of ``select_merchant_visits``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions import classify, dates, series
from ledgermill.functions.counterparty import MERCHANT
from ledgermill.functions.money import AMOUNT_TYPE, divide_half_even, safe_divide, total
from ledgermill.functions.text import first_match
from ledgermill.keys import ACCOUNT_KEY
from ledgermill.operators.enrich import parse_upi_lines
from ledgermill.operators.medians import aggregate_with_medians
from ledgermill.operators.trends import fill_months, explode_months
from ledgermill.relational import (
    filter_without_pushdown,
    alias_columns,
    full_outer_join_all,
    skew_safe_join,
    top_n_per_group,
)
from ledgermill.rules import Settings
from ledgermill.sources.scratch import Scratch

TOP_MERCHANTS = 10
# Hash buckets per group for the two-stage top-k. Each bucket's top merchants merge in one task.
_TOP_K_BUCKETS = 256

# The only visit columns this module reads. Statistics and profiles scan them several times, so
# staging them is cheaper than parsing the descriptions again.
VISIT_COLUMNS = (
    "account_id",
    "merchant_name",
    "txn_date",
    "debit",
    "category",
    "payment_method",
)

# Visit frequency labels, each with an exclusive upper bound on the mean gap in days.
VISIT_FREQUENCIES = (("regular", 14), ("occasional", 30))
RAREST_FREQUENCY = "rare"


def select_merchant_visits(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Return UPI merchant transactions, including refunds, with merchant name and payment method."""
    payments = parse_upi_lines(ledger, settings.personal_keywords)
    merchant_payments = filter_without_pushdown(payments, F.col("send_to") == MERCHANT)
    visits = merchant_payments.select(
        *ledger.columns, F.col("recipient_name").alias("merchant_name")
    )
    return visits.withColumn(
        "payment_method", classify.payment_method(F.upper("description"))
    )


def compute_merchant_stats(
    visits: DataFrame,
    scratch: Scratch,
    by: Sequence[str] = ACCOUNT_KEY,
    counts: DataFrame | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute debit statistics per merchant, to two decimal places, plus any extra aggregates.

    Passing each merchant's ``transaction_count`` as ``counts`` saves one pass over the visits.
    """
    count = F.count("*")
    summary_aggs = {
        "transaction_count": count,
        "total_spent": total("debit"),
        "average_transaction": divide_half_even(F.sum("debit"), count, 2).cast(
            AMOUNT_TYPE
        ),
    }
    dispersion_aggs = {
        "largest_transaction": F.max("debit"),
        "smallest_transaction": F.min("debit"),
        "transaction_volatility": F.stddev_samp("debit").try_cast(AMOUNT_TYPE),
    }
    keys = [*by, "merchant_name"]
    aggs = alias_columns(**summary_aggs, **dispersion_aggs, **extra_aggs)
    stats = aggregate_with_medians(visits, keys, ["debit"], aggs, scratch, counts)
    median = F.bround("median_debit", 2).cast(AMOUNT_TYPE).alias("median_transaction")
    return stats.select(*keys, *summary_aggs, median, *dispersion_aggs, *extra_aggs)


def compute_visit_gaps(visits: DataFrame, by: Sequence[str] = ACCOUNT_KEY) -> DataFrame:
    """Compute visit frequency per merchant. A single visit has a gap of 0 and counts as regular."""
    aggs = alias_columns(visit_count=F.count("*"), **_visit_frequency_columns())
    return visits.groupBy(*by, "merchant_name").agg(*aggs)


def compute_spend_concentration(
    visits: DataFrame, by: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Compute the share of merchant spending that goes to the top five and top ten merchants."""
    merchants = visits.groupBy(*by, "merchant_name").agg(
        total("debit").alias("total_spent")
    )
    spent = F.col("total_spent")
    overall_totals = merchants.groupBy(*by).agg(
        *alias_columns(total_unique_merchants=F.count("*"), all_spent=F.sum(spent))
    )
    top_n_aggs = {
        f"top_{n}": F.sum(F.when(F.col("rank_no") <= n, spent)) for n in (1, 5, 10)
    }
    top_n_totals = (
        _select_top_merchants(merchants, by, 10)
        .groupBy(*by)
        .agg(*alias_columns(**top_n_aggs))
    )
    all_spent = F.col("all_spent")
    shares = alias_columns(
        top_5_share=safe_divide(F.col("top_5"), all_spent) * 100,
        top_10_share=safe_divide(F.col("top_10"), all_spent) * 100,
        merchant_diversity_score=1 - safe_divide(F.col("top_1"), all_spent),
    )
    group_totals = full_outer_join_all(by, overall_totals, top_n_totals).where(
        "total_unique_merchants > 0"
    )
    return group_totals.select(*by, "total_unique_merchants", *shares)


def top_merchant_months(
    visits: DataFrame, by: Sequence[str] = ACCOUNT_KEY, top_n: int = TOP_MERCHANTS
) -> DataFrame:
    """Sum each top merchant's debits for every month in which its group has any merchant visit."""
    top_merchants = _compute_top_merchant_series(visits, by, top_n)
    return explode_months(
        top_merchants, [*by, "merchant_name"], debit_sum=F.col("spent")
    )


def merchant_profiles(
    visits: DataFrame,
    scratch: Scratch,
    by: Sequence[str] = ACCOUNT_KEY,
    top_n: int = TOP_MERCHANTS,
) -> DataFrame:
    """Build a profile of each top merchant.

    A profile covers spend, consistency, peak and lowest month, visit frequency, categories and
    payment methods. The top merchants are selected first, so medians and distinct labels are
    computed only for them.
    """
    frequency_aggs = _visit_frequency_columns()
    label_aggs = {
        "categories_used": _concat_distinct_labels("category"),
        "payment_methods_used": _concat_distinct_labels("payment_method"),
    }
    keys = [*by, "merchant_name"]
    top_merchants = scratch.stage(_compute_top_merchant_series(visits, by, top_n))
    top_visits = skew_safe_join(visits, top_merchants.select(*keys), keys, "left_semi")
    stats = compute_merchant_stats(
        top_visits, scratch, by, top_merchants, **frequency_aggs, **label_aggs
    )
    months, spent = F.col("months"), F.col("spent")
    return (
        top_merchants.select(*keys, "rank_no", months, spent)
        .join(stats, keys)
        .select(
            *by,
            "rank_no",
            "merchant_name",
            "total_spent",
            "transaction_count",
            "average_transaction",
            "median_transaction",
            safe_divide(F.lit(1), F.col("transaction_volatility") + 1).alias(
                "spending_consistency"
            ),
            series.peak_month(months, spent).alias("most_active_month"),
            series.lowest_month(months, spent).alias("least_active_month"),
            "avg_days_between_visits",
            "visit_frequency",
            "first_transaction",
            "last_transaction",
            *label_aggs,
            F.map_from_arrays(months, spent).alias("monthly_spending"),
        )
    )


def _select_top_merchants(
    merchants: DataFrame, by: Sequence[str], top_n: int
) -> DataFrame:
    return top_n_per_group(
        merchants, by, [F.desc("total_spent"), "merchant_name"], top_n
    )


def _compute_top_merchant_series(
    visits: DataFrame, by: Sequence[str], top_n: int
) -> DataFrame:
    """Compute the top merchants' rank, transaction count and ``spent`` series in one pass.

    Merchants outside their hash bucket's top N collapse into null-named rows that only contribute
    their months. Even a group with very many merchants therefore sends few rows to the task that
    fills its series.
    """
    name = F.col("merchant_name")
    month = dates.month_start("txn_date").alias("month")
    bucket_key = [*by, "heat"]
    ordering = [F.desc("total_spent"), name]
    count_agg = {"transaction_count": F.sum("transaction_count")}
    monthly_candidates = (
        visits.groupBy(*by, name, month)
        .agg(*alias_columns(spent=total("debit"), transaction_count=F.count("*")))
        .withColumn("heat", F.pmod(F.xxhash64(name), _TOP_K_BUCKETS))
        .repartition(*bucket_key)
        .withColumn(
            "total_spent", F.sum("spent").over(Window.partitionBy(*bucket_key, name))
        )
        .withColumn(
            "place",
            F.dense_rank().over(Window.partitionBy(*bucket_key).orderBy(*ordering)),
        )
        .groupBy(
            *bucket_key,
            F.when(F.col("place") <= top_n, name).alias("merchant_name"),
            "month",
        )
        .agg(*alias_columns(spent=total("spent"), **count_agg))
        .withColumn("entrant", F.struct("heat", name))
    )
    filled = fill_months(
        monthly_candidates,
        by,
        "entrant",
        ["spent"],
        total_spent=total("spent"),
        **count_agg,
    )
    candidates = filled.withColumn("merchant_name", F.col("entrant.merchant_name"))
    ranked = top_n_per_group(candidates, by, [name.isNull(), *ordering], top_n)
    return ranked.where(name.isNotNull()).drop("entrant")


def _visit_frequency_columns() -> dict[str, Column]:
    # The gaps between consecutive visits sum to the full date range, so no sort is needed.
    first_date = F.min("txn_date")
    last_date = F.max("txn_date")
    mean_gap = F.coalesce(
        safe_divide(F.datediff(last_date, first_date), F.count("*") - 1), F.lit(0.0)
    )
    cases = ((mean_gap < days, label) for label, days in VISIT_FREQUENCIES)
    return {
        "first_transaction": first_date,
        "last_transaction": last_date,
        "avg_days_between_visits": mean_gap,
        "visit_frequency": first_match(cases, RAREST_FREQUENCY),
    }


def _concat_distinct_labels(label_col: str) -> Column:
    return F.array_join(F.sort_array(F.collect_set(label_col)), ",")
