"""Maintenance jobs, each run on its own copy of the stored ledger."""

from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.money import total
from ledgermill.keys import STATEMENT_KEY
from ledgermill.operators import corrections
from ledgermill.plans import maintenance, totals
from ledgermill.relational import alias_columns, full_outer_join_all, sparse_join
from ledgermill.sources.config import load_ingest_rules, load_settings
from ledgermill.sources.scratch import Scratch
from ledgermill.sources.tables import read_ledger, read_table
from ledgermill.sources.warehouse import Warehouse

# Inclusive lower bounds on loaded_at for the second and third batches of ledger rows.
_BATCH_STARTS = (datetime(2025, 1, 1, tzinfo=UTC), datetime(2025, 7, 1, tzinfo=UTC))


def append_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly parsed lines into the ledger and count existing and added rows by month."""
    warehouse = _create_warehouse_with_ledger(spark, data_dir)
    is_added = F.col("txn_id") > maintenance.append_lines(
        _prepare_new_lines(spark, data_dir), warehouse
    )
    agg_exprs = alias_columns(
        stored_count=F.count_if(~is_added),
        added_count=F.count_if(is_added),
        debit_sum=total("debit"),
        credit_sum=total("credit"),
    )
    return warehouse.entries.read().groupBy("account_id", "month_year").agg(*agg_exprs)


def replace_reissued_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly parsed statements in full and mark each statement kept, added or replaced."""
    warehouse = _create_warehouse_with_ledger(spark, data_dir)
    new_lines = _prepare_new_lines(spark, data_dir)
    entries_before = warehouse.entries.read()
    maintenance.replace_statements(new_lines, warehouse)
    agg_exprs = {
        "line_count": F.count("*"),
        "debit_sum": total("debit"),
        "credit_sum": total("credit"),
    }
    statements = full_outer_join_all(
        STATEMENT_KEY,
        entries_before.groupBy(*STATEMENT_KEY).agg(F.count("*").alias("stored")),
        new_lines.groupBy(*STATEMENT_KEY).agg(F.count("*").alias("arrived")),
        warehouse.entries.read()
        .groupBy(*STATEMENT_KEY)
        .agg(*alias_columns(**agg_exprs)),
    )
    return statements.selectExpr(
        *STATEMENT_KEY,
        "IF(arrived IS NULL, 'kept', IF(stored IS NULL, 'added', 'replaced')) AS outcome",
        "IF(arrived IS NULL, 0, coalesce(stored, 0)) AS removed_count",
        *agg_exprs,
    )


def dedupe_reloaded_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reloaded entries and return the remaining rows with their occurrence counts."""
    warehouse = _create_warehouse_with_ledger(spark, data_dir)
    maintenance.deduplicate_entries(warehouse)
    duplicate_counts = (
        warehouse.removed_entries.read()
        .groupBy(F.col("kept_txn_id").alias("txn_id"))
        .count()
    )
    ledger_columns = ("txn_id", "account_id", "txn_date", "debit", "credit", "category")
    deduplicated = warehouse.entries.read().join(duplicate_counts, "txn_id", "left")
    return deduplicated.selectExpr(
        *ledger_columns, "1 + coalesce(count, 0) AS copy_count"
    )


def apply_category_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge category edits into the ledger and list the edited rows with old and new category."""
    warehouse = _create_warehouse_with_ledger(spark, data_dir)
    edits = read_table(spark, data_dir, "category_edits")
    winning_edits = maintenance.apply_edits(edits, warehouse, Scratch(spark))
    return winning_edits.join(warehouse.entries.read(), "txn_id").select(
        "txn_id",
        "account_id",
        "old_category",
        "category",
        "edit_id",
        "valid_edit_count",
    )


def recategorize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill categories from the current keywords, preserving edits, and summarize changes."""
    edits = read_table(spark, data_dir, "category_edits")
    settings = load_settings(spark, data_dir)
    warehouse = _create_warehouse_with_ledger(spark, data_dir)
    category_assignments = maintenance.recategorize(
        edits, settings, warehouse, Scratch(spark)
    )
    return corrections.summarize_category_changes(category_assignments)


def maintain_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, merge statements, apply edits and keywords, then total by month and category."""
    warehouse = _create_warehouse_with_ledger(spark, data_dir)
    new_lines = _prepare_new_lines(spark, data_dir)
    edits = read_table(spark, data_dir, "category_edits")
    settings = load_settings(spark, data_dir)
    maintenance.update_ledger(new_lines, edits, settings, warehouse)
    new_statements = new_lines.select(
        *STATEMENT_KEY, F.lit(True).alias("is_new")
    ).distinct()
    winning_edits = warehouse.winning_edits.read()
    entries_with_edits = sparse_join(
        warehouse.entries.read(), winning_edits, ["txn_id"], "left"
    )
    agg_exprs = alias_columns(
        transaction_count=F.count("*"),
        new_count=F.count("is_new"),
        edited_count=F.count("edit_id"),
        debit_sum=total("debit"),
        credit_sum=total("credit"),
    )
    flagged_entries = sparse_join(
        entries_with_edits, new_statements, STATEMENT_KEY, "left"
    )
    return flagged_entries.groupBy("account_id", "month_year", "category").agg(
        *agg_exprs
    )


def refresh_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly totals incrementally from three ledger batches, in load order."""
    ledger = read_ledger(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for batch_id, (start, end) in enumerate(
        pairwise((None, *_BATCH_STARTS, None)), start=1
    ):
        batch = ledger.where(F.col("loaded_at") >= start) if start else ledger
        batch = batch.where(F.col("loaded_at") < end) if end else batch
        totals.merge_batch(batch, batch_id, warehouse)
    return warehouse.monthly_totals.read()


def _create_warehouse_with_ledger(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    maintenance.import_entries(read_ledger(spark, data_dir), warehouse)
    return warehouse


def _prepare_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = load_ingest_rules(spark, data_dir)
    return maintenance.prepare_lines(
        read_table(spark, data_dir, "raw_rows"), rules, Scratch(spark)
    )
