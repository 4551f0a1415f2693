"""Maintenance jobs that modify the ledger.

Each job rewrites only the affected month and account-bucket partitions, and commits them atomically
after writing its audit trail. An interrupted job leaves the ledger unchanged, and reruns are
idempotent.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions import classify
from ledgermill.keys import LINE_KEY, STATEMENT_KEY
from ledgermill.operators import corrections, parsing
from ledgermill.relational import (
    filter_without_pushdown,
    find_new_rows,
    split_by_bloom_filter,
    sparse_join,
    skew_safe_join,
    union_by_name,
)
from ledgermill.rules import IngestRules, Settings
from ledgermill.sources.layout import LEDGER_LAYOUT, with_ledger_partition
from ledgermill.sources.scratch import Scratch
from ledgermill.sources.warehouse import Warehouse

_CONTENT_COLUMNS = (*LINE_KEY, *parsing.VALUES, "category")
_PARTITION_COLUMNS = LEDGER_LAYOUT.partition_by
_CHANGE_COLUMNS = ("txn_id", "old_category", "new_category")
_NUM_ID_BUCKETS = 65_536


class LedgerCounts(NamedTuple):
    """Ledger row counts before and after a run, and the number of rows each stage affected."""

    before: int
    copies: int
    replaced: int
    added: int
    relabelled: int
    after: int


def update_ledger(
    lines: DataFrame, edits: DataFrame, settings: Settings, warehouse: Warehouse
) -> LedgerCounts:
    """Deduplicate the ledger, upsert whole statements, apply edits, then apply the keyword rules.

    All four stages are computed on keys and labels, and the ledger is rewritten once. Edits to any
    duplicate of a line are redirected to the retained row and ranked together with the winning
    edits of earlier runs. Edits to replaced lines are rejected. The ledger is committed only if the
    row counts reconcile.
    """
    entries = warehouse.entries.read()
    removed_table = warehouse.removed_entries
    with Scratch(warehouse.spark) as scratch:
        duplicates = scratch.stage(_find_duplicates(entries))
        replaced, added = _diff_reissued_statements(
            _exclude_rows(entries, duplicates), lines, warehouse, scratch
        )
        removed = union_by_name(duplicates, replaced)
        removed_table.append_new(removed, ["txn_id"])

        incoming_statements = lines.select(*STATEMENT_KEY).distinct()
        winning_edits = _resolve_edits(
            edits, entries, incoming_statements, warehouse, scratch
        )
        resolved = corrections.resolve_categories(entries, winning_edits, settings)
        # Stage these few rows, or Spark applies the anti joins to the whole ledger first.
        recategorized = scratch.stage(
            filter_without_pushdown(resolved, F.expr("new_category != category"))
        )
        deduplicated = recategorized.join(duplicates, "txn_id", "left_anti")
        editable = skew_safe_join(
            deduplicated, incoming_statements, STATEMENT_KEY, "left_anti"
        )
        changes = scratch.stage(_select_category_decisions(editable))
        warehouse.category_changes.append_new(changes, _CHANGE_COLUMNS)

        partitions = LEDGER_LAYOUT.partitions_of(union_by_name(removed, changes))
        in_affected_partition = LEDGER_LAYOUT.is_in(partitions)
        labels = changes.withColumnRenamed("new_category", "label")
        candidates, unaffected = split_by_bloom_filter(
            entries.where(in_affected_partition),
            union_by_name(removed, changes),
            ["txn_id"],
        )
        retained = corrections.with_edits(candidates, labels).join(
            removed, "txn_id", "left_anti"
        )
        rewritten = union_by_name(
            unaffected, scratch.stage(union_by_name(retained, added))
        )
        after_count = entries.where(~in_affected_partition).count() + rewritten.count()
        dfs_to_count = (entries, duplicates, replaced, added, changes)
        counts = LedgerCounts(*(df.count() for df in dfs_to_count), after_count)
        if (
            counts.before - counts.copies - counts.replaced + counts.added
            != counts.after
        ):
            raise ValueError(f"The rows do not add up: {counts}")
        warehouse.entries.replace_partitions(rewritten, partitions)
    return counts


def import_entries(entries: DataFrame, warehouse: Warehouse) -> None:
    """Import rows that already have a ``txn_id``, such as those of an existing ledger."""
    warehouse.entries.append_new(with_ledger_partition(entries), ["txn_id"])


def prepare_lines(rows: DataFrame, rules: IngestRules, scratch: Scratch) -> DataFrame:
    """Parse extracted cell rows into lines, categorize them by keyword, and stage the result."""
    lines = parsing.accepted_lines(parsing.judge_rows(rows, rules))
    category = classify.category(F.upper("description"), rules.settings)
    return scratch.stage(
        lines.withColumn("category", category).select(*_CONTENT_COLUMNS)
    )


def append_lines(lines: DataFrame, warehouse: Warehouse) -> int:
    """Append the categorized lines whose statement and position are not in the ledger yet.

    Returns the previous maximum ``txn_id``; the appended rows are exactly those with a higher id.
    """
    max_txn_id = _get_max_txn_id(warehouse)
    new_lines = find_new_rows(warehouse.entries.read(), lines, LINE_KEY)
    warehouse.entries.append(_assign_txn_ids(new_lines, max_txn_id))
    return max_txn_id


def replace_statements(lines: DataFrame, warehouse: Warehouse) -> None:
    """Upsert whole statements from the given categorized lines.

    Replaced rows are archived in ``removed_entries``. A statement whose content is unchanged keeps
    its rows and their ids.
    """
    with Scratch(warehouse.spark) as scratch:
        replaced, added = _diff_reissued_statements(
            warehouse.entries.read(), lines, warehouse, scratch
        )
        warehouse.removed_entries.append_new(replaced, ["txn_id"])
        _rewrite_affected_partitions(
            warehouse,
            replaced,
            lambda df: union_by_name(_exclude_rows(df, replaced), added),
        )


def deduplicate_entries(warehouse: Warehouse) -> None:
    """Keep the first copy of each line; archive duplicates in ``removed_entries`` with its id."""
    with Scratch(warehouse.spark) as scratch:
        duplicates = scratch.stage(_find_duplicates(warehouse.entries.read()))
        warehouse.removed_entries.append_new(duplicates, ["txn_id"])
        _rewrite_affected_partitions(
            warehouse, duplicates, lambda df: _exclude_rows(df, duplicates)
        )


def apply_edits(edits: DataFrame, warehouse: Warehouse, scratch: Scratch) -> DataFrame:
    """Apply the latest valid label to each edited row; record invalid edits in ``rejected_edits``.

    ``edits`` is the full edit history. Returns the winning edits, each with its row's previous
    category as ``old_category``.
    """
    entries = warehouse.entries.read()
    validated = scratch.stage(corrections.validate_edits(edits, entries))
    warehouse.rejected_edits.append_new(
        validated.where("reason IS NOT NULL"), ["edit_id"]
    )
    current_categories = entries.selectExpr(
        "txn_id", *_PARTITION_COLUMNS, "category AS old_category"
    )
    winning_edits = corrections.winning_edits(validated.where("reason IS NULL"))
    winning_edits = scratch.stage(winning_edits.join(current_categories, "txn_id"))
    _update_categories(warehouse, winning_edits.where("label != old_category"))
    return winning_edits


def recategorize(
    edits: DataFrame, settings: Settings, warehouse: Warehouse, scratch: Scratch
) -> DataFrame:
    """Apply the current keyword rules to the whole ledger, preserving owners' manual edits.

    Changed rows are logged in ``category_changes``. Returns the category decision for every row.
    """
    entries = warehouse.entries.read()
    winning_edits = corrections.winning_edits(
        corrections.label_edits(edits).where("label IS NOT NULL")
    )
    decisions = scratch.stage(
        _select_category_decisions(
            corrections.resolve_categories(entries, winning_edits, settings)
        )
    )
    changes = decisions.where("new_category != old_category")
    warehouse.category_changes.append_new(changes, _CHANGE_COLUMNS)
    _update_categories(warehouse, changes.withColumnRenamed("new_category", "label"))
    return decisions


def _find_duplicates(entries: DataFrame) -> DataFrame:
    return corrections.find_reloaded_duplicates(entries).withColumn(
        "reason", F.lit("reloaded_copy")
    )


def _diff_reissued_statements(
    entries: DataFrame, lines: DataFrame, warehouse: Warehouse, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to delete and the rows to insert, with new ids, for changed statements."""
    changed_statements = scratch.stage(_find_changed_statements(entries, lines))
    replaced = sparse_join(entries, changed_statements, STATEMENT_KEY, "left_semi")
    incoming = skew_safe_join(lines, changed_statements, STATEMENT_KEY, "left_semi")
    audit_columns = {
        "reason": F.lit(corrections.REPLACED),
        "kept_txn_id": F.lit(None).cast("bigint"),
    }
    return scratch.stage(replaced.withColumns(audit_columns)), _assign_txn_ids(
        incoming, _get_max_txn_id(warehouse)
    )


def _resolve_edits(
    edits: DataFrame,
    entries: DataFrame,
    incoming_statements: DataFrame,
    warehouse: Warehouse,
    scratch: Scratch,
) -> DataFrame:
    """Store the winning and rejected edits, and return the winning ones.

    Edits rejected for an unknown id stay rejected, since a new line may have been given that id.
    """
    orphaned_edits = warehouse.rejected_edits.read().where(
        F.col("reason") == corrections.UNKNOWN_ROW
    )
    incoming_edits = corrections.label_edits(
        find_new_rows(orphaned_edits, edits, ["edit_id"])
    )
    previous_edits = find_new_rows(
        incoming_edits, warehouse.winning_edits.read(), ["edit_id"]
    )
    candidates = union_by_name(
        incoming_edits, previous_edits.withColumn("new_category", F.col("label"))
    )
    removed = warehouse.removed_entries.read()
    resolved = scratch.stage(
        corrections.resolve_edit_targets(
            candidates, entries, removed, incoming_statements
        )
    )
    warehouse.rejected_edits.append_new(
        resolved.where("reason IS NOT NULL"), ["edit_id"]
    )
    valid_edits = resolved.where("reason IS NULL").withColumn(
        "txn_id", F.col("target_id")
    )
    warehouse.winning_edits.replace(corrections.winning_edits(valid_edits))
    return warehouse.winning_edits.read()


def _select_category_decisions(resolved: DataFrame) -> DataFrame:
    renamed = resolved.withColumnRenamed("category", "old_category")
    return renamed.select(
        *_CHANGE_COLUMNS, "decided_by", "account_id", "debit", *_PARTITION_COLUMNS
    )


def _get_max_txn_id(warehouse: Warehouse) -> int:
    """Return the highest ``txn_id`` assigned, including removed rows so ids are never reused."""
    tables = (warehouse.entries, warehouse.removed_entries)
    ids = union_by_name(*(table.read().select("txn_id") for table in tables))
    return ids.agg(F.max("txn_id")).first()[0] or 0


def _assign_txn_ids(lines: DataFrame, max_txn_id: int) -> DataFrame:
    """Assign deterministic ids in parallel across hash buckets, so task retries give the same ids."""
    bucket = F.pmod(F.xxhash64(*LINE_KEY), _NUM_ID_BUCKETS)
    index_in_bucket = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*LINE_KEY))
        .cast("bigint")
        - 1
    )
    generated_columns = {
        "txn_id": index_in_bucket * _NUM_ID_BUCKETS + bucket + (max_txn_id + 1),
        "loaded_at": F.current_timestamp(),
    }
    return with_ledger_partition(lines.select(*_CONTENT_COLUMNS)).withColumns(
        generated_columns
    )


def _find_changed_statements(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the keys of the statements in ``lines`` that are new or differ from the stored rows."""
    stored = sparse_join(
        entries, lines.select(*STATEMENT_KEY).distinct(), STATEMENT_KEY, "left_semi"
    )
    weighted = union_by_name(
        stored.select(*_CONTENT_COLUMNS, F.lit(-1).alias("weight")),
        lines.select(*_CONTENT_COLUMNS, F.lit(1).alias("weight")),
    )
    count_diffs = weighted.groupBy(*_CONTENT_COLUMNS).agg(
        F.sum("weight").alias("surplus")
    )
    return count_diffs.where("surplus != 0").select(*STATEMENT_KEY).distinct()


def _exclude_rows(df: DataFrame, removed: DataFrame) -> DataFrame:
    return sparse_join(df, removed.select("txn_id"), ["txn_id"], "left_anti")


def _update_categories(warehouse: Warehouse, changes: DataFrame) -> None:
    _rewrite_affected_partitions(
        warehouse, changes, lambda df: corrections.with_edits(df, changes)
    )


def _rewrite_affected_partitions(
    warehouse: Warehouse,
    affected_rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``transform`` to the partitions containing ``affected_rows``; others are not rewritten."""
    partitions = LEDGER_LAYOUT.partitions_of(affected_rows)
    partition_rows = warehouse.entries.read().where(LEDGER_LAYOUT.is_in(partitions))
    warehouse.entries.replace_partitions(transform(partition_rows), partitions)
