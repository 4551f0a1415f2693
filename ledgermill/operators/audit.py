"""Data quality checks for missing statement lines, missing months and unused rule keywords."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions import classify, dates
from ledgermill.functions.money import TOTAL, total
from ledgermill.keys import POSITION_KEY, STATEMENT_KEY
from ledgermill.operators.corrections import deduplicate_lines
from ledgermill.relational import alias_columns
from ledgermill.rules import Settings

# Progressively coarser grouping keys for reconciling a statement: a few thousand rows of one table,
# then a few hundred pages, then the whole statement.
_MERGE_LEVEL_KEYS = (
    ("start.page_no", "start.table_no", "shiftright(start.row_no, 12)"),
    ("shiftright(start.page_no, 8)",),
    (),
)


def reconcile_balances(ledger: DataFrame) -> DataFrame:
    """Reconcile each statement against its running balance, excluding reloaded duplicates.

    A line is a break if its opening balance differs from the previous line's balance. A run of
    consecutive lines is summarized by its opening balance, closing balance and breaks. Adjacent
    runs are merged hierarchically, so no task has to sort a very long statement.
    """
    runs = deduplicate_lines(ledger).select(
        *STATEMENT_KEY,
        *alias_columns(
            start=F.struct(*POSITION_KEY, "txn_id"),
            line_count=F.lit(1),
            opening_balance=F.expr("balance + debit - credit").cast(TOTAL),
            closing_balance=F.col("balance"),
            break_count=F.lit(0),
            first_break=F.lit(None),
            unexplained_amount=F.lit(0),
        ),
    )
    for level_keys in _MERGE_LEVEL_KEYS:
        runs = _merge_runs(runs, level_keys)
    reconciled = runs.withColumn("first_break", F.col("first_break.txn_id"))
    return reconciled.withColumnRenamed("first_break", "first_break_txn_id").drop(
        "start"
    )


def find_coverage_gaps(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Return each range of missing months between two active months of an account at a bank."""
    months = ledger.select(
        "account_id",
        classify.bank_name("document_id", settings).alias("bank_name"),
        dates.month_start("txn_date").alias("month"),
    ).distinct()
    bank_window = Window.partitionBy("account_id", "bank_name").orderBy("month")
    gap_columns = alias_columns(
        first_missing=dates.month_label(F.add_months("previous", 1)),
        last_missing=dates.month_label(F.add_months("month", -1)),
        missing_months=F.months_between("month", "previous").cast("int") - 1,
    )
    with_previous = months.withColumn("previous", F.lag("month").over(bank_window))
    return with_previous.select("account_id", "bank_name", *gap_columns).where(
        "missing_months > 0"
    )


def compute_keyword_coverage(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Count the rows each category keyword matches, and how many of them get its category.

    Rows are pre-aggregated by their set of matching keywords. There are few distinct sets, and only
    those are exploded by keyword.
    """
    rules = settings.category_rules
    matched_rules = F.sort_array(
        F.array_distinct(classify.find_matching_rules(F.upper("description"), settings))
    )
    matches = (
        ledger.groupBy(matched_rules.alias("hits"))
        .agg(*alias_columns(row_count=F.count("*"), debit=F.sum("debit")))
        .withColumn("winner", classify.get_rule_category(F.array_min("hits"), settings))
        .withColumn("rule_no", F.explode_outer("hits"))
    )
    rule_rows = [
        {"rule_no": rule_no, **rule._asdict()} for rule_no, rule in enumerate(rules)
    ]
    keywords = ledger.sparkSession.createDataFrame(pa.Table.from_pylist(rule_rows))
    is_assigned_category = classify.get_rule_category(
        F.col("rule_no"), settings
    ) == F.col("winner")
    counts = matches.groupBy("rule_no").agg(
        F.sum("row_count").alias("match_count"),
        F.sum(F.when(is_assigned_category, F.col("row_count"))).alias("win_count"),
        total(F.when(is_assigned_category, F.col("debit"))).alias("won_debit"),
    )
    return (
        keywords.join(counts, "rule_no", "left").fillna(0).drop("rule_no", "is_prefix")
    )


def _merge_runs(runs: DataFrame, level_keys: Sequence[str]) -> DataFrame:
    group_keys = {
        f"block_{index}": F.expr(key_expr) for index, key_expr in enumerate(level_keys)
    }
    window = Window.partitionBy(*STATEMENT_KEY, *group_keys).orderBy("start")
    discrepancy = F.col("opening_balance") - F.lag("closing_balance").over(window)
    is_break = F.col("jump") != 0
    aggregations = alias_columns(
        start=F.min("start"),
        line_count=F.sum("line_count"),
        opening_balance=F.min_by("opening_balance", "start"),
        closing_balance=F.max_by("closing_balance", "start"),
        break_count=F.sum("break_count") + F.count_if(is_break),
        first_break=F.min(
            F.when(is_break, F.col("start")).otherwise(F.col("first_break"))
        ),
        unexplained_amount=total(F.expr("unexplained_amount + coalesce(jump, 0)")),
    )
    with_discrepancy = runs.withColumns(group_keys).withColumn("jump", discrepancy)
    return (
        with_discrepancy.groupBy(*STATEMENT_KEY, *group_keys)
        .agg(*aggregations)
        .drop(*group_keys)
    )
