"""Dry runs that report what download and ingest would reject, without loading any data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.keys import LINE_KEY
from ledgermill.operators import files, mail, mime, parsing
from ledgermill.relational import union_by_name
from ledgermill.rules import IngestRules
from ledgermill.sources.scratch import Scratch
from ledgermill.sources.warehouse import Warehouse

_ATTACHMENT_COLUMNS = ("message_seq", "attachment_no", "account_id")
_CONTENT_COLUMNS = ("size_bytes", "content_sha256", "is_pdf")


def list_flat_attachments(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish each attachment's size and digest; failures go to ``undecodable_flat_attachments``."""
    decoded = mail.extract_flat_attachments(
        messages.select("message_seq", "account_id", "attachments")
    )
    return _publish_attachments(
        _summarize_content(decoded).distinct(), mail.FLAT, (), warehouse
    )


def list_mime_attachments(
    messages: DataFrame, bodies: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Publish each MIME attachment's size and digest.

    Decoding failures and malformed payloads go to ``undecodable_mime_attachments``.
    """
    with Scratch(warehouse.spark) as scratch:
        outlines = scratch.stage(mime.parse_outlines(messages))
        attachments = mail.extract_mime_attachments(
            outlines, _summarize_content(mail.decode_bodies(bodies))
        )
        malformed = outlines.where("NOT is_valid").withColumn(
            "problem", F.lit("bad_payload")
        )
        location_columns = ("attachment_id", "depth")
        return _publish_attachments(
            union_by_name(attachments, malformed),
            mail.MIME,
            location_columns,
            warehouse,
        )


def validate_cell_rows(
    rows: DataFrame, rules: IngestRules, warehouse: Warehouse
) -> DataFrame:
    """Publish each extracted row's validation outcome, and the ``rejected_rows`` with their cells."""
    with Scratch(warehouse.spark) as scratch:
        validated = scratch.stage(
            parsing.judge_rows(rows, rules).select(*LINE_KEY, "cells", "outcome")
        )
        warehouse.publish("rejected_rows", parsing.rejected_rows(validated))
        return warehouse.publish("row_outcomes", validated.drop("cells"))


def _summarize_content(decoded: DataFrame) -> DataFrame:
    return files.with_content_summary(decoded).drop("file_bytes")


def _publish_attachments(
    attachments: DataFrame,
    provider: str,
    location_columns: tuple[str, ...],
    warehouse: Warehouse,
) -> DataFrame:
    listing = attachments.select(
        *_ATTACHMENT_COLUMNS, *location_columns, *_CONTENT_COLUMNS, "problem"
    )
    published = warehouse.publish(f"{provider}_attachments", listing)
    undecodable = published.where("problem IS NOT NULL").select(
        *_ATTACHMENT_COLUMNS, "problem"
    )
    warehouse.publish(f"undecodable_{provider}_attachments", undecodable)
    return published.where("problem IS NULL").drop("problem")
