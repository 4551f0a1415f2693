"""Download and unlock statements in account owners' folders; ``sync`` loads them into the ledger.

Each stage first records its planned output in the warehouse, then writes the recorded files that
are missing from the folders. Stages can therefore run independently and resume when rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions import file_names
from ledgermill.functions.money import total
from ledgermill.keys import STATEMENT_KEY
from ledgermill.operators import files
from ledgermill.operators.mail import LANDED_FILE_KEY
from ledgermill.plans import acquire
from ledgermill.plans.failed_unlocks import FailedUnlockCache
from ledgermill.relational import (
    first_per_key,
    find_new_rows,
    alias_columns,
    union_by_name,
)
from ledgermill.rules import Settings
from ledgermill.sources.drop_folders import DropFolders
from ledgermill.sources.formats import CONTAINER, StatementFormat
from ledgermill.sources.scratch import Scratch
from ledgermill.sources.tables import MailTables
from ledgermill.sources.warehouse import Warehouse


def write_files_to_folder(
    files_df: DataFrame, folder: str, target: DropFolders, warehouse: Warehouse
) -> None:
    """Write one folder of a file table to disk, keeping the lowest ``file_id`` per file name."""
    folder_files = files.filter_by_folder(files_df, folder)
    deduplicated = first_per_key(
        folder_files.select(*files.SOURCE_FILE_COLUMNS), LANDED_FILE_KEY, ["file_id"]
    )
    duplicates = folder_files.select(*files.SOURCE_FILE_COLUMNS).join(
        deduplicated, "file_id", "left_anti"
    )
    rejected = union_by_name(
        find_invalid_file_names(deduplicated),
        duplicates.withColumn("reason", F.lit("repeated_name")),
    )
    quarantine_files(rejected, f"lay_out_{folder}", warehouse)
    target.save(folder_files.join(deduplicated, "file_id", "left_semi"))


def download_attachments(
    messages: MailTables,
    routes: DataFrame,
    locked: DropFolders,
    warehouse: Warehouse,
    only_pdfs: bool = False,
) -> int:
    """Save the routed attachments whose file names are not in use, and return the number saved."""
    with Scratch(warehouse.spark) as scratch:
        existing_files = scratch.stage(locked.names(warehouse.spark))
        account_mail = MailTables(*map(locked.own, messages))
        acquire.download_attachments(
            account_mail, routes, warehouse, existing_files, only_pdfs
        )
        landed = warehouse.landed_files.read()
        missing_files = scratch.stage(
            find_new_rows(
                existing_files, landed.select(*LANDED_FILE_KEY), LANDED_FILE_KEY
            )
        )
        quarantine_files(find_invalid_file_names(missing_files), "download", warehouse)
        return locked.save(
            landed.join(missing_files, list(LANDED_FILE_KEY), "left_semi")
        )


def unlock(
    locked: DropFolders,
    unlocked: DropFolders,
    passwords: DataFrame,
    warehouse: Warehouse,
    file_format: StatementFormat = CONTAINER,
    reread: bool = False,
) -> int:
    """Save an unlocked copy of each locked statement under its standard name; return the count.

    Name collisions are resolved with a suffix, and renames are logged in ``saved_files``. A file
    that failed to unlock is retried only if its size, its modification time or the passwords of its
    owner's cohort have changed (see ``failed_unlocks``), or if ``reread`` is set.
    """
    failure_cache = FailedUnlockCache(warehouse, passwords, file_format)
    with Scratch(warehouse.spark) as scratch:
        locked_listing, unlocked_listing = (
            scratch.stage(folders.names(warehouse.spark))
            for folders in (locked, unlocked)
        )
        unsaved = find_new_rows(
            warehouse.saved_files.read(), locked_listing, LANDED_FILE_KEY
        )
        pending = unsaved if reread else failure_cache.worth_trying(unsaved, scratch)
        statements = locked.statements(pending).withColumn(
            "file_id", F.xxhash64(*LANDED_FILE_KEY)
        )
        contents = scratch.stage(statements)
        acquire.unlock_statements(
            contents, passwords, warehouse, unlocked_listing, file_format
        )

        attempts = warehouse.unlock_log.read(
            only=contents.select(*files.SOURCE_FILE_COLUMNS)
        )
        succeeded = attempts.where("document_id IS NOT NULL")
        failure_cache.record(
            contents.join(succeeded, list(files.SOURCE_FILE_COLUMNS), "left_anti"),
            scratch,
        )
        reserved_names = warehouse.saved_files.read().selectExpr(
            "account_id", "saved_name AS file_name"
        )
        resolved = scratch.stage(
            _resolve_name_collisions(
                succeeded, union_by_name(unlocked_listing, reserved_names)
            )
        )
        quarantine_files(
            find_invalid_file_names(resolved, "saved_name"), "unlock", warehouse
        )
        warehouse.saved_files.append(
            resolved.where(file_names.is_valid_file_name(F.col("saved_name")))
        )

        existing_names = unlocked_listing.selectExpr(
            "account_id", "file_name AS saved_name"
        )
        missing_files = find_new_rows(
            existing_names, warehouse.saved_files.read(), existing_names.columns
        )
        files_to_save = warehouse.unlocked_files.read().join(
            missing_files, list(files.SOURCE_FILE_COLUMNS)
        )
        return unlocked.save(files_to_save.withColumn("file_name", F.col("saved_name")))


def build_file_lineage(
    unlocked: DropFolders, settings: Settings, warehouse: Warehouse
) -> DataFrame:
    """Return the origin and ledger totals of each statement in the unlocked folders."""
    statements = unlocked.statements(unlocked.names(warehouse.spark))
    saved = files.with_content_summary(statements).withColumnRenamed(
        "file_name", "saved_name"
    )
    mail_files = warehouse.landed_files.read().select(
        *LANDED_FILE_KEY, F.lit("mail").alias("sent_by")
    )
    transactions = warehouse.ingest_target(settings).transactions.read()
    aggregations = alias_columns(
        transaction_count=F.count("*"),
        debit_sum=total("debit"),
        credit_sum=total("credit"),
    )
    lineage_columns = alias_columns(
        origin=F.coalesce(
            F.when(F.isnull("new_name"), "unlocked"), "sent_by", F.lit("locked")
        ),
        source_name=F.col("file_name"),
        new_name=F.coalesce("new_name", "saved_name"),
    )
    metric_columns = ["transaction_count", "debit_sum", "credit_sum"]
    return (
        saved.join(warehouse.saved_files.read(), ["account_id", "saved_name"], "left")
        .withColumn("file_name", F.coalesce("file_name", "saved_name"))
        .join(mail_files, list(LANDED_FILE_KEY), "left")
        .join(
            transactions.groupBy(*STATEMENT_KEY).agg(*aggregations),
            list(STATEMENT_KEY),
            "left",
        )
        .select(
            "account_id",
            *lineage_columns,
            "saved_name",
            "content_sha256",
            *metric_columns,
        )
        .fillna(0, metric_columns)
    )


def _resolve_name_collisions(
    unlocked_files: DataFrame, taken_names: DataFrame
) -> DataFrame:
    """Assign each available standard name to the first file that maps to it, by ``file_name``.

    Other files append their digest to the name or, if that is too long, to just its bank prefix.
    """
    key = ["account_id", "new_name"]
    first_per_name = first_per_key(unlocked_files, key, ["file_name"])
    available = find_new_rows(
        taken_names.withColumnRenamed("file_name", "new_name"), first_per_name, key
    )
    assigned_names = available.select(
        *files.SOURCE_FILE_COLUMNS, F.col("new_name").alias("saved_name")
    )
    long_name = F.concat("document_id", F.lit(file_names.STATEMENT_EXTENSION))
    short_name = F.concat_ws(
        "_", *(F.substring_index(long_name, "_", count) for count in (1, -1))
    )
    fallback_name = F.when(
        file_names.is_valid_file_name(long_name), long_name
    ).otherwise(short_name)
    named_files = unlocked_files.join(
        assigned_names, list(files.SOURCE_FILE_COLUMNS), "left"
    )
    return named_files.withColumn("saved_name", F.coalesce("saved_name", fallback_name))


def find_invalid_file_names(df: DataFrame, name_column: str = "file_name") -> DataFrame:
    """Return the rows with an invalid file name, adding a rejection ``reason``."""
    invalid = df.where(~file_names.is_valid_file_name(F.col(name_column)))
    return invalid.withColumn("reason", F.lit("impossible_name"))


def quarantine_files(rejected: DataFrame, stage: str, warehouse: Warehouse) -> None:
    """Idempotently record the files that a stage could not save, each with its ``reason``."""
    if not rejected.isEmpty():
        rows = rejected.select(*LANDED_FILE_KEY, F.lit(stage).alias("stage"), "reason")
        warehouse.set_aside_files.append_new(rows, rows.columns)
