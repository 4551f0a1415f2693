"""Queries over the statement files in each account's drop folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.functions import file_names
from ledgermill.operators import files
from ledgermill.plans import acquire, folder_workflow
from ledgermill.sources.drop_folders import DropFolders
from ledgermill.sources.scratch import Scratch
from ledgermill.sources.tables import read_table
from ledgermill.sources.warehouse import Warehouse

_RENAME_LOG_COLUMNS = ("file_id", "file_name", "new_name", "renamed")


def scan_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unlocked files to one folder per account and list the statements found there."""
    folders = DropFolders(Scratch(spark).uri)
    warehouse = Warehouse.temporary(spark)
    folder_workflow.write_files_to_folder(
        _read_statement_files(spark, data_dir), files.UNLOCKED, folders, warehouse
    )
    statements = files.with_content_summary(folders.statements(folders.names(spark)))
    return statements.select(
        "account_id", "file_name", "document_id", "size_bytes", "content_sha256"
    )


def statement_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each downloaded statement's standard name from the month in its file name."""
    locked = files.select_statement_files(
        _read_statement_files(spark, data_dir), files.LOCKED
    )
    return files.with_standard_names(locked).select(*_RENAME_LOG_COLUMNS)


def statement_periods_from_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive standard file names using the stricter rule, which supports date ranges."""
    locked = files.select_statement_files(
        _read_statement_files(spark, data_dir), files.LOCKED
    )
    renamed = files.with_standard_names(locked, file_names.standard_name_from_range)
    return renamed.select(*_RENAME_LOG_COLUMNS)


def unlock_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlock the downloaded statements with the account passwords and return the unlock log."""
    warehouse = Warehouse.temporary(spark)
    all_files = _read_statement_files(spark, data_dir)
    acquire.unlock_statements(
        files.select_statement_files(all_files, files.LOCKED),
        read_table(spark, data_dir, "account_passwords"),
        warehouse,
        existing=files.filter_by_folder(all_files, files.UNLOCKED),
    )
    naming_columns = ("new_name", "renamed", "body_sha256", "name_clash", "document_id")
    return warehouse.unlock_log.read().select(
        *files.SOURCE_FILE_COLUMNS, "status", "password_no", *naming_columns
    )


def extract_statement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and store the cell rows of all unlocked statements, with page and file errors."""
    unlocked = files.select_statement_files(
        _read_statement_files(spark, data_dir), files.UNLOCKED
    )
    cell_rows = Warehouse.temporary(spark).publish(
        "cell_rows", files.extract_cell_rows(unlocked)
    )
    return cell_rows.drop("error")


def _read_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_files")
