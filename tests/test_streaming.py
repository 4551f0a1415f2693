"""Test streaming jobs with late-arriving data, mid-batch failures and batch replays."""

import uuid
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from ledgermill.operators import files
from ledgermill.sources.config import load_routes
from ledgermill.sources.tables import SCHEMAS, MailTables, read_table
from ledgermill.streaming import arrivals, running_totals
from ledgermill.streaming.inbox import run_available_now, read_table_stream
from tests.awkward_tables import NOON, make_ledger_entry, make_valid_statement
from tests.support import make_arrow_table, make_df, read_table_rows, tuples


class FileStreamSource:
    def __init__(self, spark, root: Path, table_name: str):
        self._table = table_name
        self._folder = root / table_name
        self._folder.mkdir()
        self.stream = read_table_stream(spark, str(self._folder), table_name)

    def deliver(self, *rows):
        table = make_arrow_table(SCHEMAS[self._table], list(rows))
        pq.write_table(table, self._folder / f"{uuid.uuid4().hex}.parquet")


@pytest.fixture
def replayed(monkeypatch):
    """Return a runner that fails a job between a batch write and its checkpoint commit, then restarts it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("stopped for the test")

        return original_foreach_batch(writer, process_then_fail)

    def run_with_replay(make_job):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            run_available_now(make_job())
        run_available_now(make_job())

    return run_with_replay


def test_totals_count_each_row_exactly_once(
    spark, tmp_path, warehouse, stop_at, replayed
):
    source = FileStreamSource(spark, tmp_path, "ledger_entries")
    source.deliver(
        make_ledger_entry(1, "2025-04-01", 10), make_ledger_entry(2, "2025-04-02", -5)
    )
    with stop_at("category_totals"):
        run_available_now(
            running_totals.track_category_totals(source.stream, warehouse)
        )
    source.deliver(
        make_ledger_entry(3, "2025-04-03", 7), make_ledger_entry(4, "1999-01-01", 1)
    )
    replayed(lambda: running_totals.track_category_totals(source.stream, warehouse))
    columns = ("month_year", "transaction_count", "debit_sum", "debit_max")
    assert tuples(warehouse.category_totals.read(), *columns) == [
        ("1999-01", 1, 1, 1),
        ("2025-04", 3, 12, 10),
    ]


def test_late_statement_does_not_overwrite_latest_balance(
    spark, tmp_path, rules, warehouse, replayed
):
    source = FileStreamSource(spark, tmp_path, "ledger_entries")
    for row in (
        make_ledger_entry(1, "2025-04-01", balance=0),
        make_ledger_entry(2, "2024-04-01", balance=50),
    ):
        source.deliver(row)
        replayed(
            lambda: running_totals.track_balances(
                source.stream, rules.settings, warehouse
            )
        )
    balances_df = warehouse.latest_balances.read()
    assert tuples(balances_df, "txn_id", "balance", "transaction_count") == [(1, 0, 2)]


def test_late_edit_does_not_overwrite_newer_edit(spark, tmp_path, warehouse, replayed):
    source = FileStreamSource(spark, tmp_path, "category_edits")
    ledger_df = make_df(spark, "txn_id bigint", [(1,)])
    source.deliver((1, 1, "rent", NOON))
    run_available_now(arrivals.track_edits(source.stream, ledger_df, warehouse))
    source.deliver((2, 1, "grocery", NOON - timedelta(days=900)), (3, 1, None, NOON))
    replayed(lambda: arrivals.track_edits(source.stream, ledger_df, warehouse))
    assert tuples(warehouse.winning_edits.read(), "edit_id", "label") == [(1, "RENT")]
    assert tuples(warehouse.rejected_edits.read(), "edit_id") == [(3,)]


def test_statement_ingestion_is_idempotent_on_replay(
    spark, tmp_path, rules, warehouse, replayed
):
    source = FileStreamSource(spark, tmp_path, "statement_files")
    source.deliver(
        *[(1, 1, "unlocked", "north.pdf", make_valid_statement("1", "1"), NOON)] * 2
    )
    replayed(lambda: arrivals.ingest_statements(source.stream, rules, warehouse))
    assert warehouse.ingest_target(rules.settings).transactions.read().count() == 2


def test_attachments_are_deduplicated_by_name_across_runs(
    spark, tmp_path, awkward_dir, warehouse, replayed
):
    flat_source = FileStreamSource(spark, tmp_path, "mail_flat")
    mime_source = FileStreamSource(spark, tmp_path, "mail_mime")
    messages = MailTables(
        flat_source.stream,
        mime_source.stream,
        read_table(spark, awkward_dir, "mail_bodies"),
    )
    routes = load_routes(spark, awkward_dir, "east")
    original_message, resent_message = read_table_rows(awkward_dir, "mail_flat")[:2]
    flat_source.deliver(original_message)
    replayed(lambda: arrivals.land_attachments(messages, routes, warehouse))
    flat_source.deliver(resent_message)
    run_available_now(arrivals.land_attachments(messages, routes, warehouse))
    assert tuples(warehouse.landed_files.read(), "message_seq", "attachment_no") == [
        (1, 1)
    ]
    assert tuples(warehouse.skipped_attachments.read(), "message_seq", "problem") == [
        (1, "repeated_name"),
        (2, "name_exists"),
    ]
