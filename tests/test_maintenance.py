"""Test audit trails, atomicity and idempotency of updates to the ledger and its totals."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ledgermill.plans import maintenance, totals
from tests.awkward_tables import NOON, make_ledger_entry
from tests.support import assert_same_rows, make_df, collect_rows, tuples


@pytest.fixture
def book(spark, warehouse):
    """Return a warehouse seeded with two statements.

    One spans April and May and has a duplicate line; the other covers June.
    """
    rows = [
        make_ledger_entry(1, "2025-04-30", 10, description="FRESH MART"),
        make_ledger_entry(2, "2025-05-01", 20, description="FRESH MART"),
        make_ledger_entry(3, "2025-06-01", 30, document_id="june", category="RENT"),
        make_ledger_entry(4, "2025-05-01", 20, row_no=2),
    ]
    maintenance.import_entries(make_df(spark, "ledger_entries", rows), warehouse)
    return warehouse


def lines(spark, *rows):
    return make_df(spark, "ledger_entries", list(rows)).drop("txn_id", "loaded_at")


def assert_job_atomic_and_idempotent(job, book, stop_at):
    """Assert that neither an interrupted run nor a rerun after success changes the ledger."""
    before = collect_rows(book.entries.read())
    june_paths = [path for path in book.entries.paths() if "=2025-06/" in path]
    with stop_at("entries"):
        job()
    assert_same_rows(book.entries.read(), before)
    job()
    after = collect_rows(book.entries.read())
    job()
    assert_same_rows(book.entries.read(), after)
    assert june_paths[0] in book.entries.paths()


def test_append_assigns_unique_ids_without_reuse(spark, book, stop_at):
    maintenance.deduplicate_entries(book)
    batch_df = lines(
        spark, *(make_ledger_entry(row_no, debit=99) for row_no in range(2, 2000))
    )
    assert_job_atomic_and_idempotent(
        lambda: maintenance.append_lines(batch_df, book), book, stop_at
    )
    new_ids = [
        txn_id
        for (txn_id,) in tuples(book.entries.read().where("debit = 99"), "txn_id")
    ]
    assert len(set(new_ids)) == len(new_ids) == 1997 and min(new_ids) > 4


def test_reissued_statement_replaces_lines_across_partitions(spark, book, stop_at):
    batch_df = lines(
        spark,
        make_ledger_entry(1, "2025-03-01", 7),
        make_ledger_entry(1, debit=8, document_id="new"),
    )
    assert_job_atomic_and_idempotent(
        lambda: maintenance.replace_statements(batch_df, book), book, stop_at
    )
    assert tuples(book.entries.read(), "month_year", "debit") == [
        ("2025-03", 7),
        ("2025-04", 8),
        ("2025-06", 30),
    ]
    assert tuples(book.removed_entries.read(), "txn_id") == [(1,), (2,), (4,)]


def test_removed_duplicates_reference_retained_row(book, stop_at):
    assert_job_atomic_and_idempotent(
        lambda: maintenance.deduplicate_entries(book), book, stop_at
    )
    assert tuples(book.entries.read(), "txn_id") == [(1,), (2,), (3,)]
    assert tuples(book.removed_entries.read(), "txn_id", "kept_txn_id") == [(4, 2)]


def test_invalid_edits_are_rejected_with_reasons(spark, book, stop_at, scratch):
    rows = [(1, 2, " shopping", NOON), (2, 2, "FUEL", NOON), (3, 77, "RENT", NOON)]
    edits_df = make_df(spark, "category_edits", rows * 2)
    assert_job_atomic_and_idempotent(
        lambda: maintenance.apply_edits(edits_df, book, scratch), book, stop_at
    )
    categories = [
        category for _, category in tuples(book.entries.read(), "txn_id", "category")
    ]
    assert categories == ["OTHER", "SHOPPING", "RENT", "OTHER"]
    assert tuples(book.rejected_edits.read(), "edit_id", "reason") == [
        (2, "unknown_label"),
        (3, "unknown_transaction"),
    ]


def test_backfill_logs_category_changes(spark, rules, book, stop_at, scratch):
    edits_df = make_df(spark, "category_edits", [(1, 2, "RENT", NOON)])
    assert_job_atomic_and_idempotent(
        lambda: maintenance.recategorize(edits_df, rules.settings, book, scratch),
        book,
        stop_at,
    )
    categories = [
        category for _, category in tuples(book.entries.read(), "txn_id", "category")
    ]
    assert categories == ["GROCERY", "RENT", "RENT", "OTHER"]
    assert tuples(book.category_changes.read()) == [
        (1, "OTHER", "GROCERY", "rule"),
        (2, "OTHER", "RENT", "edit"),
    ]


def test_update_ledger_end_to_end(spark, rules, book, stop_at):
    batch_df = lines(
        spark,
        make_ledger_entry(1, "2025-06-02", 31, document_id="june", category="SHOPPING"),
    )
    rows = [(1, 2, "SHOPPING", NOON), (2, 4, "rent", NOON), (3, 3, "SALARY", NOON)]
    edits_df = make_df(
        spark, "category_edits", [*rows, (4, 1, "FUEL", NOON), (5, 99, "RENT", NOON)]
    )
    before = collect_rows(book.entries.read())
    with stop_at("entries"):
        maintenance.update_ledger(batch_df, edits_df, rules.settings, book)
    assert_same_rows(book.entries.read(), before)
    assert maintenance.update_ledger(batch_df, edits_df, rules.settings, book) == (
        4,
        1,
        1,
        1,
        2,
        3,
    )

    # A late-arriving, older edit of the removed duplicate must not override the applied edit.
    late_edits_df = make_df(
        spark, "category_edits", [(6, 4, "EDUCATION", NOON - timedelta(days=1))]
    )
    assert maintenance.update_ledger(batch_df, late_edits_df, rules.settings, book) == (
        3,
        0,
        0,
        0,
        0,
        3,
    )
    labels = tuples(book.entries.read(), "debit", "category")
    assert labels == [(10, "GROCERY"), (20, "RENT"), (31, "SHOPPING")]
    assert tuples(
        book.removed_entries.read(), "txn_id", "debit", "reason", "kept_txn_id"
    ) == [
        (3, 30, "replaced_line", None),
        (4, 20, "reloaded_copy", 2),
    ]
    assert tuples(book.rejected_edits.read(), "edit_id", "reason") == [
        (3, "replaced_line"),
        (4, "unknown_label"),
        (5, "unknown_transaction"),
    ]


def test_late_batch_updates_running_totals_exactly_once(spark, warehouse, stop_at):
    first_batch_df = make_df(
        spark, "ledger_entries", [make_ledger_entry(1, "2025-05-01", credit=100)]
    )
    late_batch_df = make_df(
        spark, "ledger_entries", [make_ledger_entry(2, "2024-01-01", debit=30)]
    )
    assert totals.merge_batch(first_batch_df, 1, warehouse)
    with stop_at("monthly_totals"):
        totals.merge_batch(late_batch_df, 2, warehouse)
    assert not totals.merge_batch(first_batch_df, 1, warehouse)
    assert totals.merge_batch(late_batch_df, 2, warehouse)
    assert not totals.merge_batch(late_batch_df, 2, warehouse)
    assert tuples(
        warehouse.monthly_totals.read(), "month_year", "running_net", "last_batch"
    ) == [
        ("2024-01", -30, 2),
        ("2025-05", 70, 1),
    ]


def test_unchanged_rows_are_shuffled_only_on_write(
    spark, rules, warehouse, count_shuffled
):
    ledger_df = (
        make_df(spark, "ledger_entries", [make_ledger_entry(0)])
        .withColumn("txn_id", F.expr("explode(sequence(0L, 2000L))"))
        .withColumn("row_no", F.col("txn_id") % 2000)
        .withColumn("document_id", F.expr("string(row_no div 10)"))
    )
    maintenance.import_entries(ledger_df, warehouse)
    batch_df = lines(spark, make_ledger_entry(1, document_id="7"))
    edits_df = make_df(spark, "category_edits", [(1, 2000, "RENT", NOON)])
    with count_shuffled() as shuffle_counts:
        counts = maintenance.update_ledger(
            batch_df, edits_df, rules.settings, warehouse
        )
    assert counts == (2001, 1, 10, 1, 1, 1991)
    assert max(shuffle_counts["txn_id"], shuffle_counts["description"]) < 2200
