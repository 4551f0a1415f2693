"""Streaming jobs, run by replaying stored tables in batches with a restart between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions.money import total
from ledgermill.keys import STATEMENT_KEY
from ledgermill.operators import corrections, files
from ledgermill.relational import alias_columns
from ledgermill.rules import OTHER
from ledgermill.sources.config import load_ingest_rules, load_routes, load_settings
from ledgermill.sources.tables import MailTables, read_ledger, read_mail, read_table
from ledgermill.sources.warehouse import Warehouse
from ledgermill.streaming import arrivals, running_totals
from ledgermill.streaming.inbox import backfill


def stream_statement_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of statement files and summarize each statement in the ledger."""
    rules = load_ingest_rules(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    backfill(
        {"statement_files": read_table(spark, data_dir, "statement_files")},
        F.col("file_id"),
        lambda file_stream: arrivals.ingest_statements(file_stream, rules, warehouse),
    )
    agg_exprs = alias_columns(
        transaction_count=F.count("*"),
        debit_sum=total("debit"),
        credit_sum=total("credit"),
        first_date=F.min("txn_date"),
        last_date=F.max("txn_date"),
        uncategorized_count=F.count_if(F.col("transaction_category") == OTHER),
    )
    transactions = warehouse.ingest_target(rules.settings).transactions.read()
    return transactions.groupBy(*STATEMENT_KEY, "bank_name").agg(*agg_exprs)


def stream_new_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land attachments from the mail streams and list the landed files."""
    mail_tables = read_mail(spark, data_dir)
    routes = load_routes(spark, data_dir)
    existing = files.filter_by_folder(
        read_table(spark, data_dir, "statement_files"), files.LOCKED
    )
    warehouse = Warehouse.temporary(spark)
    backfill(
        {"mail_flat": mail_tables.flat, "mail_mime": mail_tables.mime},
        F.col("message_seq"),
        lambda flat, mime: arrivals.land_attachments(
            MailTables(flat, mime, mail_tables.bodies), routes, warehouse, existing
        ),
    )
    landed = files.with_content_summary(warehouse.landed_files.read())
    return landed.select(
        "account_id", "file_name", "message_seq", "size_bytes", "content_sha256"
    )


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each account's monthly category totals from a ledger stream."""
    warehouse = Warehouse.temporary(spark)
    backfill(
        {"ledger_entries": read_ledger(spark, data_dir)},
        F.unix_seconds("loaded_at"),
        lambda entries: running_totals.track_category_totals(entries, warehouse),
    )
    return warehouse.category_totals.read()


def stream_latest_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the latest balance per account and bank from a ledger stream."""
    settings = load_settings(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    backfill(
        {"ledger_entries": read_ledger(spark, data_dir)},
        F.unix_seconds("loaded_at"),
        lambda entries: running_totals.track_balances(entries, settings, warehouse),
    )
    return warehouse.latest_balances.read()


def stream_category_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of category edits and aggregate the ledger by current category."""
    ledger = read_ledger(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    backfill(
        {"category_edits": read_table(spark, data_dir, "category_edits")},
        F.col("edit_id"),
        lambda edits: arrivals.track_edits(edits, ledger, warehouse),
    )
    agg_exprs = alias_columns(
        transaction_count=F.count("*"),
        debit_sum=total("debit"),
        edited_count=F.count_if("is_edited"),
    )
    edited_ledger = corrections.with_edits(ledger, warehouse.winning_edits.read())
    return edited_ledger.groupBy("account_id", "category").agg(*agg_exprs)
