"""Corrections to stored ledger rows: deduplication, manual edits and keyword rule changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions import classify
from ledgermill.functions.money import total
from ledgermill.functions.text import first_match, strip
from ledgermill.keys import LINE_KEY, STATEMENT_KEY
from ledgermill.relational import (
    first_per_key,
    alias_columns,
    split_by_bloom_filter,
    sparse_join,
    skew_safe_join,
    union_by_name,
)
from ledgermill.rules import CATEGORIES, OTHER, Settings

# Rejection reasons for edits. REPLACED is also a reason for removing a row from the ledger.
UNKNOWN_LABEL = "unknown_label"
UNKNOWN_ROW = "unknown_transaction"
REPLACED = "replaced_line"


def deduplicate_lines(ledger: DataFrame) -> DataFrame:
    """Keep the first stored row per statement line. Equal charges at different positions are kept."""
    return first_per_key(ledger, LINE_KEY, ["txn_id"])


def find_reloaded_duplicates(ledger: DataFrame) -> DataFrame:
    """Return the duplicates of reloaded lines, with the retained row's ID as ``kept_txn_id``."""
    candidates, _ = split_by_bloom_filter(
        ledger, ledger.groupBy(*LINE_KEY).count().where("count > 1"), LINE_KEY
    )
    retained_ids = candidates.groupBy(*LINE_KEY).agg(
        F.min("txn_id").alias("kept_txn_id")
    )
    return skew_safe_join(candidates, retained_ids, LINE_KEY).where(
        "txn_id != kept_txn_id"
    )


def label_edits(edits: DataFrame) -> DataFrame:
    """Deduplicate edits and add the normalized category as ``label``, or null if it is unknown."""
    normalized_category = F.upper(strip(F.col("new_category")))
    distinct_edits = edits.select(
        "edit_id", "txn_id", "new_category", "edited_at"
    ).distinct()
    return distinct_edits.withColumn(
        "label", F.when(normalized_category.isin(*CATEGORIES), normalized_category)
    )


def validate_edits(edits: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the labelled edits, with a rejection ``reason`` for those that cannot be applied."""
    # Filter the ledger first so that a small batch of edits can be broadcast against it.
    edited_rows = ledger.join(edits.select("txn_id").distinct(), "txn_id", "left_semi")
    known_ids = edited_rows.select("txn_id", F.lit(True).alias("is_known"))
    rejection_rules = (
        (F.isnull("label"), UNKNOWN_LABEL),
        (F.isnull("is_known"), UNKNOWN_ROW),
    )
    joined = skew_safe_join(label_edits(edits), known_ids, ["txn_id"], "left")
    return joined.withColumn("reason", first_match(rejection_rules)).drop("is_known")


def resolve_edit_targets(
    labelled_edits: DataFrame,
    ledger: DataFrame,
    removed_rows: DataFrame,
    reissued_statements: DataFrame,
) -> DataFrame:
    """Add the ``target_id`` of the row each edit now applies to, and any rejection ``reason``.

    An edit to a duplicate in ``removed_rows`` is redirected to the retained row. An edit is
    rejected if its line was replaced or its statement is in ``reissued_statements``.
    """
    all_rows = union_by_name(ledger.select("txn_id", *STATEMENT_KEY), removed_rows)
    replaced_rows = removed_rows.where(F.col("reason") == REPLACED)
    edited_rows, _ = split_by_bloom_filter(all_rows, labelled_edits, ["txn_id"])
    targets = (
        edited_rows.groupBy("txn_id", *STATEMENT_KEY)
        .agg(F.coalesce(F.max("kept_txn_id"), "txn_id").alias("target_id"))
        .join(
            replaced_rows.selectExpr("txn_id AS target_id", "true AS is_gone"),
            "target_id",
            "left",
        )
    )
    targets = skew_safe_join(
        targets,
        reissued_statements.withColumn("is_new", F.lit(True)),
        STATEMENT_KEY,
        "left",
    )
    rejection_rules = (
        (F.isnull("label"), UNKNOWN_LABEL),
        (F.isnull("target_id"), UNKNOWN_ROW),
        (F.col("is_gone") | F.col("is_new"), REPLACED),
    )
    resolved = skew_safe_join(labelled_edits, targets, ["txn_id"], "left")
    return resolved.select(
        *labelled_edits.columns,
        "target_id",
        first_match(rejection_rules).alias("reason")
    )


def winning_edits(valid_edits: DataFrame) -> DataFrame:
    """Return the latest edit for each ledger row, breaking ties by the highest ``edit_id``."""
    latest = F.max(F.struct("edited_at", "edit_id", "label"))
    aggregated = valid_edits.groupBy("txn_id").agg(
        *alias_columns(latest=latest, valid_edit_count=F.count("*"))
    )
    return aggregated.select("txn_id", "latest.*", "valid_edit_count")


def with_edits(ledger: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Apply the latest edits to ``category`` and flag the affected rows with ``is_edited``."""
    updates = {
        "category": F.coalesce("label", "category"),
        "is_edited": F.isnotnull("label"),
    }
    return _join_labels(ledger, latest_edits).withColumns(updates).drop("label")


def resolve_categories(
    ledger: DataFrame, latest_edits: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``new_category`` and ``decided_by``. Precedence is edit, then rule, then stored value."""
    rule_category = classify.category(F.upper("description"), settings)
    candidates = _join_labels(ledger, latest_edits).withColumn("by_rule", rule_category)
    matches_rule = F.col("by_rule") != OTHER
    decision_columns = {
        "new_category": F.coalesce(
            "label", F.when(matches_rule, F.col("by_rule")), "category"
        ),
        "decided_by": (
            F.when(F.isnotnull("label"), "edit")
            .when(matches_rule, "rule")
            .otherwise("stored")
        ),
    }
    return candidates.withColumns(decision_columns).drop("label", "by_rule")


def summarize_category_changes(decisions: DataFrame) -> DataFrame:
    """Count rows and accounts and sum debits by old category, new category and decision source."""
    aggregates = alias_columns(
        transaction_count=F.count("*"),
        account_count=F.count_distinct("account_id"),
        debit_sum=total("debit"),
    )
    return decisions.groupBy("old_category", "new_category", "decided_by").agg(
        *aggregates
    )


def _join_labels(ledger: DataFrame, latest_edits: DataFrame) -> DataFrame:
    return sparse_join(
        ledger, latest_edits.select("txn_id", "label"), ["txn_id"], "left"
    )
