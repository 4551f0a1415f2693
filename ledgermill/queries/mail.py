"""Queries over mail exports and their attachments."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators import files, mail
from ledgermill.plans import acquire, inspection
from ledgermill.sources.config import load_routes
from ledgermill.sources.tables import read_mail, read_table
from ledgermill.sources.warehouse import Warehouse

_CONTENT_COLUMNS = ("size_bytes", "content_sha256")


def route_statement_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages from both mail providers that contain bank statements."""
    routed = mail.route_messages(
        read_mail(spark, data_dir), load_routes(spark, data_dir)
    )
    return routed.drop("file_name")


def attachment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing file name for each statement message's attachment."""
    routed = mail.route_messages(
        read_mail(spark, data_dir), load_routes(spark, data_dir)
    )
    return routed.drop("subject")


def explode_flat_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the size and digest of each flat mail attachment, quarantining undecodable ones."""
    messages = read_table(spark, data_dir, "mail_flat")
    return inspection.list_flat_attachments(messages, Warehouse.temporary(spark))


def explode_mime_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each MIME attachment's size and digest, quarantining malformed payloads and bodies."""
    _, messages, bodies = read_mail(spark, data_dir)
    return inspection.list_mime_attachments(
        messages, bodies, Warehouse.temporary(spark)
    )


def download_statement_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all banks' attachments, skipping existing file names, and list the landed files."""
    warehouse = Warehouse.temporary(spark)
    existing = files.filter_by_folder(
        read_table(spark, data_dir, "statement_files"), files.LOCKED
    )
    routes = load_routes(spark, data_dir)
    acquire.download_attachments(
        read_mail(spark, data_dir), routes, warehouse, existing
    )
    landed = files.with_content_summary(warehouse.landed_files.read())
    return landed.select(
        "account_id", "file_name", "bank", "message_seq", *_CONTENT_COLUMNS
    )
