"""Definitions of all tables that the jobs persist under a single root directory."""

import uuid
from functools import cached_property
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from ledgermill.keys import STATEMENT_KEY, STATEMENT_FILE_KEY
from ledgermill.rules import Settings
from ledgermill.sources.folders import Folder
from ledgermill.sources.layout import (
    BODIES_LAYOUT,
    BODY_BUCKET_COLUMN,
    BUCKET_COLUMN,
    LEDGER_LAYOUT,
    REJECTS_LAYOUT,
    Layout,
)
from ledgermill.sources.scratch import Scratch
from ledgermill.sources.store import KeyedTable, StoredTable
from ledgermill.sources.tables import LINE_SCHEMA, SCHEMAS, VALUE_SCHEMA

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}
# Gzip is not splittable, so cap the records per file to bound the size of each read task.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 500_000}

_ATTACHMENT_SCHEMA = """
    account_id bigint, file_name string,
    provider string, message_seq bigint, attachment_no int, bank string"""
_UNLOCKED_SCHEMA = """
    file_id bigint, account_id bigint, file_name string, new_name string, document_id string"""
_TRANSACTION_SCHEMA = f"""
    {LINE_SCHEMA}, txn_key string, bank_name string, {VALUE_SCHEMA},
    month_year string, quarter string, day_of_week string, is_weekend boolean,
    is_debit boolean, is_credit boolean, amount_range string, is_recurring boolean,
    payment_method string, transaction_category string,
    counterparty struct<
        details_kind: string, details_source: string, send_to: string, transaction_id: string,
        recipient_name: string, recipient_bank: string, banking_type: string, atm_name: string,
        terminal_id: string, reference_id: string, atm_location: string,
        cheque_number: string, cheque_bank: string>"""
_MONTH_TOTALS_SCHEMA = (
    "transaction_count bigint, debit_sum decimal(28,2), credit_sum decimal(28,2)"
)


class IngestTarget(NamedTuple):
    """The output tables of the ingest job for one ledger name.

    ``statement_months`` is a write-ahead index of the months that hold each statement's rows.
    ``ingest_log`` tracks files from tables and streams; ``synced_files`` tracks files in folders.
    """

    transactions: StoredTable
    rejected_rows: StoredTable
    statement_months: StoredTable
    ingest_log: KeyedTable
    synced_files: KeyedTable
    sync_runs: StoredTable


class Warehouse:
    """Catalog of the tables under ``root``, which must be on storage shared by all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, application-scoped warehouse in the shared checkpoint directory."""
        return cls(spark, Scratch(spark).path)

    @cached_property
    def landed_files(self) -> StoredTable:
        """Raw statement attachments, one row per account and file name."""
        return self._table("landed_files", f"{_ATTACHMENT_SCHEMA}, file_bytes binary")

    @cached_property
    def filed_bodies(self) -> StoredTable:
        """MIME attachment bodies, bucketed for selective key lookups."""
        schema = f"{SCHEMAS['mail_bodies']}, {BODY_BUCKET_COLUMN} int"
        return self._table("filed_bodies", schema, BODIES_LAYOUT)

    @cached_property
    def skipped_attachments(self) -> StoredTable:
        """Attachments that were skipped during landing, with the reason."""
        return self._table(
            "skipped_attachments", f"{_ATTACHMENT_SCHEMA}, problem string"
        )

    @cached_property
    def unlocked_files(self) -> StoredTable:
        """Statement files with password protection removed."""
        schema = f"{_UNLOCKED_SCHEMA}, content_sha256 string, file_bytes binary"
        return self._table("unlocked_files", schema)

    @cached_property
    def unlock_log(self) -> KeyedTable:
        """The latest unlock attempt for each locked file, with its old and new names."""
        schema = f"""{_UNLOCKED_SCHEMA}, status string, password_no int,
            renamed string, body_sha256 string, name_clash boolean"""
        return self._keyed("unlock_log", schema, "file_id", "account_id", "file_name")

    @cached_property
    def failed_unlocks(self) -> KeyedTable:
        """Size and mtime of each on-disk file at its last failed unlock, with an attempt digest."""
        schema = """account_id bigint, file_name string,
            size_bytes bigint, modified_ns bigint, tried_with binary"""
        return self._keyed("failed_unlocks", schema, "account_id", "file_name")

    @cached_property
    def saved_files(self) -> StoredTable:
        """Rename log with the original, standardized and saved names of on-disk locked files."""
        schema = """file_id bigint, account_id bigint, file_name string,
            new_name string, renamed string, saved_name string"""
        return self._table("saved_files", schema)

    @cached_property
    def set_aside_files(self) -> StoredTable:
        """Files that could not be saved to the filesystem, with the failure stage and reason."""
        schema = "account_id bigint, file_name string, stage string, reason string"
        return self._table("set_aside_files", schema)

    def ingest_target(self, settings: Settings) -> IngestTarget:
        """Return the configured ledger's tables. Both writers and readers resolve them here."""
        ledger_dir = f"ledger_{quote(settings.ledger_name, safe='')}"
        rejected_schema = (
            f"{LINE_SCHEMA}, cells array<string>, reason string, error string"
        )
        months_schema = "account_id bigint, document_id string, month_year string"
        log_schema = """account_id bigint, document_id string, file_id bigint, content_sha256 string,
            lost_name boolean, is_bad_file boolean, failed_pages bigint, transaction_count bigint"""
        synced_schema = """account_id bigint, document_id string, size_bytes bigint, modified_ns bigint,
            content_sha256 string, read_with string, version_count int, loaded_run int,
            line_count bigint, removed_count bigint, problem string"""
        runs_schema = "run_no int, listed_files bigint, opened_files bigint, ingested_files bigint"
        return IngestTarget(
            self._table(
                f"{ledger_dir}/transactions",
                f"{_TRANSACTION_SCHEMA}, {BUCKET_COLUMN} int",
                LEDGER_LAYOUT,
            ),
            self._table(
                f"{ledger_dir}/rejected_rows",
                f"{rejected_schema}, {BUCKET_COLUMN} int",
                REJECTS_LAYOUT,
            ),
            self._table(f"{ledger_dir}/statement_months", months_schema),
            self._keyed(f"{ledger_dir}/ingest_log", log_schema, *STATEMENT_FILE_KEY),
            self._keyed(f"{ledger_dir}/synced_files", synced_schema, *STATEMENT_KEY),
            self._table(f"{ledger_dir}/sync_runs", runs_schema),
        )

    @cached_property
    def entries(self) -> StoredTable:
        """The maintained ledger: entries with IDs, whose categories account owners can correct."""
        schema = f"{SCHEMAS['ledger_entries']}, month_year string, {BUCKET_COLUMN} int"
        return self._table("entries", schema, LEDGER_LAYOUT)

    @cached_property
    def removed_entries(self) -> StoredTable:
        """Removed ledger entries with the reason and, for reloaded duplicates, the retained ID."""
        schema = f"{SCHEMAS['ledger_entries']}, reason string, kept_txn_id bigint"
        return self._table("removed_entries", schema)

    @cached_property
    def rejected_edits(self) -> StoredTable:
        """Category edits that reference an unknown label or ledger entry."""
        return self._table(
            "rejected_edits", f"{SCHEMAS['category_edits']}, reason string"
        )

    @cached_property
    def winning_edits(self) -> KeyedTable:
        """The latest valid edit for each ledger entry."""
        schema = "txn_id bigint, edited_at timestamp, edit_id bigint, label string"
        return self._keyed("winning_edits", schema, "txn_id")

    @cached_property
    def category_changes(self) -> StoredTable:
        """Audit log of category changes made by backfills."""
        schema = (
            "txn_id bigint, old_category string, new_category string, decided_by string"
        )
        return self._table("category_changes", schema)

    @cached_property
    def monthly_totals(self) -> KeyedTable:
        """Totals and running net per account and month."""
        schema = f"""account_id bigint, month_year string, {_MONTH_TOTALS_SCHEMA},
            running_net decimal(28,2), last_batch int"""
        return self._keyed("monthly_totals", schema, "account_id", "month_year")

    @cached_property
    def category_totals(self) -> KeyedTable:
        """Totals per account, month and category."""
        schema = f"""account_id bigint, month_year string, category string, {_MONTH_TOTALS_SCHEMA},
            debit_max decimal(18,2)"""
        return self._keyed(
            "category_totals", schema, "account_id", "month_year", "category"
        )

    @cached_property
    def latest_balances(self) -> KeyedTable:
        """The latest balance per account and bank."""
        schema = """account_id bigint, bank_name string,
            txn_id bigint, txn_date date, balance decimal(18,2), transaction_count bigint"""
        return self._keyed("latest_balances", schema, "account_id", "bank_name")

    @cached_property
    def category_model(self) -> StoredTable:
        """Learned feature-to-category mappings used to suggest categories."""
        schema = "clue string, category string, confidence double, support bigint"
        return self._table("category_model", schema)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named result table with ``df`` and read it back."""
        table = StoredTable(self.spark, self._result_path(name), df.schema)
        table.replace(df)
        return table.read()

    def export(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        compress: bool = False,
    ) -> DataFrame:
        """Replace ``exports/<name>`` with a plain JSON export of ``df`` and read it back.

        Data is written to a staging directory first, so a failed write leaves the current export
        intact. It is then archived in ``export_history``. ``compress`` produces ``.json.gz`` files.
        """
        root_dir = Folder(self.spark, self.root)
        export_path = f"exports/{name}"
        run_path = f"export_history/{name}/{uuid.uuid4().hex}"
        output_df = df.hint("rebalance", partition_by) if partition_by else df
        options = _JSON_OPTIONS | _GZIP_OPTIONS if compress else _JSON_OPTIONS
        output_df.write.save(
            f"{self.root}/{run_path}/draft", "json", partitionBy=partition_by, **options
        )
        root_dir.create("exports")
        if root_dir.holds(export_path):
            root_dir.rename(export_path, f"{run_path}/replaced")
        root_dir.rename(f"{run_path}/draft", export_path)
        return self.spark.read.load(
            f"{self.root}/{export_path}", "json", df.schema, **_JSON_OPTIONS
        )

    def result(self, name: str) -> DataFrame:
        """Read the latest result published under ``name``."""
        return StoredTable.open(self.spark, self._result_path(name)).read()

    def progress_path(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return f"{self.root}/progress/{quote(stream_name, safe='')}"

    def _result_path(self, name: str) -> str:
        return f"{self.root}/results/{name}"

    def _table(self, name: str, schema: str, layout: Layout = Layout()) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}", schema, layout)

    def _keyed(self, name: str, schema: str, *key_columns: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, key_columns)
