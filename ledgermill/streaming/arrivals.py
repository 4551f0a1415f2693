"""Streaming ingestion of mail, statement files and category edits.

Each micro-batch runs a job that deduplicates against the warehouse. State never expires, no
watermark drops late data, and replaying a batch is idempotent.
Each function returns a configured writer that the caller can start with any trigger.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgermill.operators import corrections, files
from ledgermill.operators.mail import FLAT, MIME
from ledgermill.plans.acquire import download_attachments, store_new_bodies
from ledgermill.plans.ingest import ingest_files
from ledgermill.relational import union_by_name
from ledgermill.rules import IngestRules
from ledgermill.sources.formats import CONTAINER, StatementFormat
from ledgermill.sources.scratch import Scratch
from ledgermill.sources.tables import MailTables
from ledgermill.sources.warehouse import Warehouse
from ledgermill.streaming.inbox import for_each_batch, for_each_batch_with_id
from ledgermill.streaming.known_statements import KnownStatements


def land_attachments(
    messages: MailTables,
    routes_df: DataFrame,
    warehouse: Warehouse,
    existing_df: DataFrame | None = None,
) -> DataStreamWriter:
    """Land attachments from both providers' streams, reading bodies from a static table.

    Both streams run as one query to avoid a race on file names. New bodies are bucketed by key
    once, during setup, so each batch reads only the buckets for its own messages.
    """
    bodies = store_new_bodies(messages.bodies, warehouse)

    def land_batch(batch_df: DataFrame) -> None:
        flat_df, mime_df = (
            batch_df.where(F.col("export") == provider).select(*stream_df.columns)
            for provider, stream_df in streams.items()
        )
        download_attachments(
            MailTables(flat_df, mime_df, bodies), routes_df, warehouse, existing_df
        )

    streams = {FLAT: messages.flat, MIME: messages.mime}
    combined_df = union_by_name(
        *(df.withColumn("export", F.lit(name)) for name, df in streams.items())
    )
    return for_each_batch(
        combined_df, land_batch, warehouse.progress_path("attachments")
    )


def ingest_statements(
    files_df: DataFrame,
    rules: IngestRules,
    warehouse: Warehouse,
    file_format: StatementFormat = CONTAINER,
) -> DataStreamWriter:
    """Ingest a stream of unlocked statement files into the ledger.

    Keyed state identifies new statements, so a batch with only new ones skips reading ledger logs.
    """
    checkpoint_path = warehouse.progress_path(f"ingest_{rules.settings.ledger_name}")
    tracker = KnownStatements(
        warehouse.ingest_target(rules.settings).statement_months, checkpoint_path
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(warehouse.spark) as scratch, tracker.storing(batch_id):
            flagged_df = scratch.stage(batch_df)
            all_new = tracker.are_new(flagged_df, batch_id)
            ingest_files(
                flagged_df.where("NOT is_seed"), rules, warehouse, file_format, all_new
            )

    stream_df = tracker.flag(files.select_statement_files(files_df, files.UNLOCKED))
    return for_each_batch_with_id(stream_df, ingest_batch, checkpoint_path)


def track_edits(
    edits_df: DataFrame, ledger_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert valid edits into ``winning_edits``. A late edit never overwrites a newer one."""

    def merge_batch(batch_df: DataFrame) -> None:
        with Scratch(warehouse.spark) as scratch:
            checked_df = scratch.stage(corrections.validate_edits(batch_df, ledger_df))
            warehouse.rejected_edits.append_new(
                checked_df.where("reason IS NOT NULL"), ["edit_id"]
            )
            valid_df = checked_df.where("reason IS NULL")
            existing_df = warehouse.winning_edits.read(only=valid_df.select("txn_id"))
            warehouse.winning_edits.upsert(
                corrections.winning_edits(union_by_name(existing_df, valid_df))
            )

    return for_each_batch(edits_df, merge_batch, warehouse.progress_path("edits"))
