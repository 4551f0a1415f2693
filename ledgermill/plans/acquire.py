"""Prepare statements for ingestion by downloading them from email and unlocking them."""

from pyspark.sql import DataFrame

from ledgermill.keys import ATTACHMENT_KEY
from ledgermill.operators import bodies, files, mail
from ledgermill.relational import find_new_rows, union_by_name
from ledgermill.sources.formats import CONTAINER, StatementFormat
from ledgermill.sources.scratch import Scratch
from ledgermill.sources.tables import MailTables
from ledgermill.sources.warehouse import Warehouse


def store_new_bodies(
    exported_bodies: DataFrame,
    warehouse: Warehouse,
    per_bucket: int = bodies.BODIES_PER_BUCKET,
) -> DataFrame:
    """Append new MIME bodies to the warehouse and return all stored bodies.

    Bodies are bucketed so that downloading a small batch reads only a few buckets. If there are
    no new bodies, only keys are compared and no content is read.
    """
    new_bodies = find_new_rows(
        warehouse.filed_bodies.read(), exported_bodies, ATTACHMENT_KEY
    )
    if count := new_bodies.count():
        warehouse.filed_bodies.append(
            bodies.with_buckets(new_bodies, count, per_bucket)
        )
    return warehouse.filed_bodies.read()


def download_attachments(
    messages: MailTables,
    routes: DataFrame,
    warehouse: Warehouse,
    existing: DataFrame | None = None,
    only_pdfs: bool = False,
) -> None:
    """Write routed attachments to ``landed_files``, deduplicated by account and file name.

    File names that are already landed or listed in ``existing`` are skipped. Skipped and
    undecodable attachments go to ``skipped_attachments``. The job is append-only and idempotent.
    A message's first attachment gets the name regardless of content, unless ``only_pdfs`` is set.
    """
    landed = warehouse.landed_files.read()
    used_names = [
        df.select(*mail.LANDED_FILE_KEY) for df in (landed, existing) if df is not None
    ]
    with Scratch(warehouse.spark) as scratch:
        attachments, contents = mail.extract_statement_attachments(
            messages, routes, scratch, only_pdfs
        )
        new_attachments = find_new_rows(landed, attachments, mail.ATTACHMENT)
        assignments = scratch.stage(
            mail.assign_file_names(new_attachments, union_by_name(*used_names))
        )
        skipped = assignments.where("problem IS NOT NULL")
        accepted = assignments.where("problem IS NULL")
        warehouse.skipped_attachments.append_new(skipped, mail.ATTACHMENT)
        warehouse.landed_files.append(contents.join(accepted, "content_id"))


def unlock_statements(
    locked_files: DataFrame,
    passwords: DataFrame,
    warehouse: Warehouse,
    existing: DataFrame | None = None,
    file_format: StatementFormat = CONTAINER,
) -> None:
    """Store a copy of each successfully unlocked file, and log every attempt with its new name.

    ``existing`` lists the file names already in the accounts' unlocked folders. Files unlocked in
    an earlier run are skipped. Failed files are retried because passwords can change.
    """
    unlock_log = warehouse.unlock_log.read(only=locked_files.select("account_id"))
    completed = unlock_log.where("document_id IS NOT NULL")
    collisions = completed.where("name_clash").selectExpr(
        "account_id", "new_name AS file_name"
    )
    used_names = (
        collisions
        if existing is None
        else union_by_name(collisions, existing.select(*collisions.columns))
    )
    with Scratch(warehouse.spark) as scratch:
        pending = find_new_rows(
            completed,
            locked_files.select(*files.SOURCE_FILE_COLUMNS),
            files.SOURCE_FILE_COLUMNS,
        )
        attempts = scratch.stage(
            files.unlock(locked_files, pending, passwords, file_format)
        )
        unlocked = attempts.where("document_id IS NOT NULL")
        warehouse.unlocked_files.append_new(
            files.with_file_identity(unlocked), files.SOURCE_FILE_COLUMNS
        )
        # When a new file reuses a name, the earlier file must be flagged as a collision too.
        newly_colliding = completed.where("NOT name_clash").join(
            unlocked, ["account_id", "new_name"], "left_semi"
        )
        log_updates = union_by_name(
            attempts.drop("file_bytes"), newly_colliding.drop("name_clash")
        )
        # Write the log last, because it marks a file as processed.
        warehouse.unlock_log.upsert(files.flag_name_collisions(log_updates, used_names))
