"""Incrementally sync the ledger with account owners' folders.

A run lists the folders and compares each file's size and modification time with its stored state.
Only files that differ are read, and their digests determine whether the content has changed. A
changed file's lines replace all stored lines of its statement. Stored lines are kept if the file
has no accepted lines or has been removed from its folder.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions import file_names
from ledgermill.functions.money import total
from ledgermill.functions.text import first_match
from ledgermill.keys import STATEMENT_KEY
from ledgermill.plans import ingest, ledger_writes
from ledgermill.relational import alias_columns
from ledgermill.rules import IngestRules, Settings
from ledgermill.sources.drop_folders import DropFolders
from ledgermill.sources.formats import CONTAINER, StatementFormat
from ledgermill.sources.scratch import Scratch
from ledgermill.sources.warehouse import IngestTarget, Warehouse


class SyncCounts(NamedTuple):
    """The number of statement files that a run listed, opened and ingested."""

    run_no: int
    listed_files: int
    opened_files: int
    ingested_files: int


def sync_folders(
    folders: DropFolders,
    rules: IngestRules,
    warehouse: Warehouse,
    file_format: StatementFormat = CONTAINER,
    reread: bool = False,
) -> SyncCounts:
    """Ingest the statement files that are new or whose content has changed.

    Any change in size or modification time triggers a read, even an earlier timestamp. ``reread``
    reads all files, for folders where a tool changes content but preserves both. A file that
    produced no lines is retried when the parsing rules change. An interrupted run is completed by
    the next one, under the same run number.
    """
    spark = warehouse.spark
    target = warehouse.ingest_target(rules.settings)
    run_no = 1 + (target.sync_runs.read().agg(F.max("run_no")).first()[0] or 0)
    with Scratch(spark) as scratch:
        listed = scratch.stage(
            _select_statement_files(folders.names(spark), rules, file_format)
        )
        known_files = target.synced_files.read(only=listed.select(*STATEMENT_KEY))
        previous_states = known_files.select(
            *STATEMENT_KEY, F.struct("*").alias("known")
        )
        listed_with_state = listed.join(previous_states, list(STATEMENT_KEY), "left")
        candidates = scratch.stage(
            listed_with_state.where(
                F.lit(reread) | _has_metadata_changed() | _should_retry()
            )
        )

        digest = F.sha2("file_bytes", 256)
        opened = scratch.stage(
            folders.statements(candidates).withColumn("content_sha256", digest)
        )
        should_ingest = _has_content_changed() | _should_retry()
        opened_count, ingest_count = opened.agg(
            F.count("*"), F.count_if(should_ingest)
        ).first()
        outcomes = spark.createDataFrame([], ingest.FILE_OUTCOMES).limit(0)
        if ingest_count:
            outcomes = _ingest_files(
                opened.where(should_ingest), rules, target, file_format, scratch
            )
        if opened_count:
            # This upsert marks files as processed, so it must come after the ledger write.
            target.synced_files.upsert(
                _build_file_states(opened, outcomes, should_ingest, run_no)
            )
        counts = SyncCounts(run_no, listed.count(), opened_count, ingest_count)

    run_columns = (
        F.lit(value).cast(field.dataType)
        for value, field in zip(counts, target.sync_runs.schema)
    )
    target.sync_runs.append(
        spark.range(1, numPartitions=1).select(*run_columns).toDF(*counts._fields)
    )
    return counts


def get_sync_status(warehouse: Warehouse, settings: Settings) -> DataFrame:
    """Return the digest, sync history and stored line totals of every file seen by a run.

    ``version_count`` is the number of runs that found the file new or changed, and
    ``removed_count`` is the total number of its lines that were replaced. ``loaded_run`` is the run
    that loaded the stored lines, or null if there are none.
    """
    target = warehouse.ingest_target(settings)
    aggregations = {"transaction_count": F.count("*")}
    aggregations |= {f"{column}_sum": total(column) for column in ("debit", "credit")}
    statement_totals = (
        target.transactions.read()
        .groupBy(*STATEMENT_KEY)
        .agg(*alias_columns(**aggregations))
    )
    state_columns = ("content_sha256", "version_count", "loaded_run", "removed_count")
    files = target.synced_files.read().select(*STATEMENT_KEY, *state_columns)
    return files.join(statement_totals, list(STATEMENT_KEY), "left").fillna(
        0, list(aggregations)
    )


def _select_statement_files(
    listing: DataFrame, rules: IngestRules, file_format: StatementFormat
) -> DataFrame:
    file_name = F.col("file_name")
    parser_fingerprint = F.lit(f"{type(file_format).__name__} {rules.digest}")
    statements = listing.where(file_names.is_statement_file(file_name))
    return statements.withColumns(
        {
            "document_id": file_names.strip_extension(file_name),
            "read_with": parser_fingerprint,
        }
    )


def _differs_from_stored(column: str) -> Column:
    return ~F.col(column).eqNullSafe(F.col(f"known.{column}"))


def _has_metadata_changed() -> Column:
    return _differs_from_stored("size_bytes") | _differs_from_stored("modified_ns")


def _has_content_changed() -> Column:
    return _differs_from_stored("content_sha256")


def _should_retry() -> Column:
    return F.isnotnull("known.problem") & _differs_from_stored("read_with")


def _ingest_files(
    pending_files: DataFrame,
    rules: IngestRules,
    target: IngestTarget,
    file_format: StatementFormat,
    scratch: Scratch,
) -> DataFrame:
    # Flag known files for retry first. Otherwise, a file reverted after an interrupted run would
    # match its stored digest and be skipped.
    retry_markers = {
        "problem": F.lit("interrupted"),
        "read_with": F.lit(None).cast("string"),
    }
    in_progress = (
        pending_files.where(F.isnotnull("known"))
        .select("known.*")
        .withColumns(retry_markers)
    )
    if not in_progress.isEmpty():
        target.synced_files.upsert(in_progress)
    parsed, outcomes, _ = ingest.parse_files(pending_files, rules, file_format, scratch)
    ledger_writes.replace(
        pending_files.select(*STATEMENT_KEY), parsed, rules.settings, target, scratch
    )
    return outcomes


def _build_file_states(
    opened: DataFrame, outcomes: DataFrame, should_ingest: Column, run_no: int
) -> DataFrame:
    has_lines = F.col("transaction_count") > 0
    previous_line_count = F.zeroifnull("known.line_count")
    removed_count = F.when(has_lines, previous_line_count).otherwise(0)
    problem_cases = (
        (~should_ingest, F.col("known.problem")),
        (has_lines, None),
        (F.col("is_bad_file"), "bad_file"),
    )
    return opened.join(outcomes, list(STATEMENT_KEY), "left").withColumns(
        {
            "version_count": F.zeroifnull("known.version_count")
            + _has_content_changed().cast("int"),
            "loaded_run": F.when(has_lines, run_no).otherwise(
                F.col("known.loaded_run")
            ),
            "line_count": F.when(has_lines, F.col("transaction_count")).otherwise(
                previous_line_count
            ),
            "removed_count": F.zeroifnull("known.removed_count") + removed_count,
            "problem": first_match(problem_cases, "no_transactions"),
        }
    )
