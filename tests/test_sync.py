"""Test ledger sync from on-disk folders: change detection, statement replacement and failure recovery."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgermill.plans import failed_unlocks, folder_workflow, sync, workflow
from ledgermill.sources.drop_folders import FILE_OPEN_COST_BYTES, DropFolders
from tests.awkward_tables import HEADER, make_statement_file, make_valid_statement
from tests.support import make_df, tuples

HISTORY_COLUMNS = (
    "document_id",
    "version_count",
    "loaded_run",
    "removed_count",
    "debit_sum",
)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "statements").mkdir()
    return tmp_path / "statements"


@pytest.fixture
def run(folder, rules, warehouse):
    def run_sync(sync_rules=rules, **options):
        return sync.sync_folders(
            DropFolders(folder, owner=1), sync_rules, warehouse, **options
        )

    return run_sync


def get_sync_history(warehouse, rules):
    return tuples(sync.get_sync_status(warehouse, rules.settings), *HISTORY_COLUMNS)


def test_sync_reads_only_touched_files_and_ingests_only_changed_ones(
    run, folder, rules, warehouse
):
    for name in ("north_a", "north_b", "north_c", "north_d"):
        (folder / f"{name}.pdf").write_bytes(make_valid_statement("1", "2"))
    (folder / "west.pdf").write_bytes(make_valid_statement("7"))
    assert run() == (1, 5, 5, 5)
    assert run() == (2, 5, 0, 0)

    (folder / "north_a.pdf").write_bytes(make_valid_statement("1", "2"))
    (folder / "north_b.pdf").write_bytes(
        make_statement_file([[[HEADER, ["9-6-2025", "POS", "5", "", "0"]]]])
    )
    os.utime(folder / "north_b.pdf", (0, 0))
    # Simulate a corrupt file.
    (folder / "north_c.pdf").write_bytes(b"<html>")
    rules_with_west = replace(
        rules, layouts={**rules.layouts, "WEST": rules.layouts["NORTH"]}
    )
    assert run(rules_with_west) == (3, 5, 4, 3)
    assert run(rules_with_west, reread=True) == (4, 5, 5, 0)
    assert get_sync_history(warehouse, rules) == [
        ("north_a", 1, 1, 0, 3),
        ("north_b", 2, 3, 2, 5),
        ("north_c", 2, 1, 0, 3),
        ("north_d", 1, 1, 0, 3),
        ("west", 1, 3, 0, 7),
    ]
    failed_df = workflow.failed_files(warehouse, rules.settings)
    assert tuples(failed_df) == [(1, "north_c.pdf", "ingest", "bad_file")]


def test_statement_replacement_is_atomic_on_failure(
    run, folder, rules, warehouse, stop_at
):
    target = warehouse.ingest_target(rules.settings)
    old_debits = [(1,), (2,), (3,)]
    new_debits = [(4,)]
    (folder / "north.pdf").write_bytes(make_valid_statement("1", "2", "3"))
    run()
    (folder / "north.pdf").write_bytes(make_valid_statement("4"))
    for table_name, expected_debits in (
        ("transactions", old_debits),
        ("rejected_rows", new_debits),
    ):
        with stop_at(table_name):
            run()
        assert tuples(target.transactions.read(), "debit") == expected_debits

    (folder / "north.pdf").write_bytes(make_valid_statement("1", "2", "3"))
    assert run().run_no == 2
    assert tuples(target.transactions.read(), "debit") == old_debits
    assert tuples(target.rejected_rows.read(), "reason") == [("before_header",)]


def test_failed_unlock_is_skipped_until_file_or_passwords_change(
    spark, folder, warehouse, monkeypatch
):
    read_calls = []
    original_statements = DropFolders.statements

    def statements_spy(folders, listing):
        read_calls.append(sorted(name[0] for (name,) in tuples(listing, "file_name")))
        return original_statements(folders, listing)

    def unlock(*password_rows, **options):
        passwords_df = make_df(
            spark, "account_id bigint, pdf_passwords string", password_rows
        )
        drop_folders = (
            DropFolders(path, owner=1) for path in (folder, folder.parent / "unlocked")
        )
        return (
            folder_workflow.unlock(*drop_folders, passwords_df, warehouse, **options),
            read_calls.pop(),
        )

    monkeypatch.setattr(DropFolders, "statements", statements_spy)
    # The passwords and the corrupt file are synthetic test data.
    (folder / "a.pdf").write_bytes(make_valid_statement("1"))
    (folder / "b.pdf").write_bytes(make_valid_statement("2", password="right"))
    (folder / "c.pdf").write_bytes(b"<html>")
    assert unlock() == (1, ["a", "b", "c"])
    assert unlock((1, None), (2, "right")) == (0, [])
    assert unlock((1, "wrong,right")) == (1, ["b", "c"])
    assert unlock((1, "wrong,right"), reread=True) == (0, ["c"])
    (folder / "c.pdf").write_bytes(make_valid_statement("3", password="right"))
    assert unlock((1, "wrong,right")) == (1, ["c"])
    assert "right" not in str(warehouse.failed_unlocks.read().collect())


def test_read_task_count_scales_with_input_size(spark, folder, scratch):
    file_sizes = [3 * FILE_OPEN_COST_BYTES] * 100 + [0] * 2000
    for i, size in enumerate(file_sizes):
        (folder / f"{i}.pdf").write_bytes(bytes(size))
    folders = DropFolders(folder, owner=1, task_bytes=16 * FILE_OPEN_COST_BYTES)
    listing_df = scratch.stage(folders.names(spark))
    missing_file_df = listing_df.limit(1).withColumn("file_name", F.lit("gone.pdf"))
    statements_df = folders.statements(scratch.stage(listing_df.union(missing_file_df)))
    cost_expr = F.sum(F.octet_length("file_bytes") / FILE_OPEN_COST_BYTES + 1)
    partition_costs = [
        cost
        for _, cost in statements_df.groupBy(F.spark_partition_id())
        .agg(cost_expr)
        .collect()
    ]
    assert (
        sum(partition_costs) == 2400
        and len(partition_costs) >= 150
        and max(partition_costs) <= 16 + 4
    )
