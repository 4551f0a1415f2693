"""End-to-end pipeline from exported mail to the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.operators.mail import LANDED_FILE_KEY
from ledgermill.plans.acquire import download_attachments, unlock_statements
from ledgermill.plans.ingest import RowCounts, ingest_files
from ledgermill.relational import union_by_name
from ledgermill.rules import IngestRules, Settings
from ledgermill.sources.formats import CONTAINER, StatementFormat
from ledgermill.sources.tables import MailTables
from ledgermill.sources.warehouse import Warehouse


def run_mail_to_ledger(
    messages: MailTables,
    routes: DataFrame,
    passwords: DataFrame,
    rules: IngestRules,
    warehouse: Warehouse,
    file_format: StatementFormat = CONTAINER,
) -> RowCounts:
    """Run the download, unlock and ingest stages.

    Each stage reads the previous stage's persisted output and skips input it has already
    processed, so stages can run independently and an interrupted run is resumed by rerunning it.
    """
    download_attachments(messages, routes, warehouse)
    unlock_statements(
        read_landed_for_unlock(warehouse), passwords, warehouse, file_format=file_format
    )
    return ingest_files(warehouse.unlocked_files.read(), rules, warehouse, file_format)


def read_landed_for_unlock(warehouse: Warehouse) -> DataFrame:
    """Read the landed files for the unlock stage, adding a deterministic ``file_id``."""
    return warehouse.landed_files.read().withColumn(
        "file_id", F.xxhash64(*LANDED_FILE_KEY)
    )


def failed_files(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """List files that did not reach the ledger, with the failing ``stage`` and ``reason``."""
    download_failures = warehouse.skipped_attachments.read().selectExpr(
        "account_id", "file_name", "'download' AS stage", "problem AS reason"
    )
    unlock_failures = (
        warehouse.unlock_log.read()
        .where("document_id IS NULL")
        .selectExpr("account_id", "file_name", "'unlock' AS stage", "status AS reason")
    )
    target = warehouse.ingest_target(settings)
    reason_sql = (
        "IF(lost_name, 'lost_name', IF(is_bad_file, 'bad_file', 'no_transactions'))"
    )
    empty_ingests = target.ingest_log.read().where("transaction_count = 0")
    ingest_failures = (
        union_by_name(
            empty_ingests.withColumn("problem", F.expr(reason_sql)),
            target.synced_files.read(),
        )
        .where("problem IS NOT NULL")
        .selectExpr(
            "account_id",
            "concat(document_id, '.pdf') AS file_name",
            "'ingest' AS stage",
            "problem AS reason",
        )
    )
    return union_by_name(
        download_failures,
        unlock_failures,
        ingest_failures,
        warehouse.set_aside_files.read(),
    )
