"""Rename and unlock statement files held as DataFrame rows, and extract their table cells."""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions import file_names
from ledgermill.functions.text import null_to_empty
from ledgermill.keys import STATEMENT_KEY, STATEMENT_FILE_KEY
from ledgermill.relational import (
    alias_columns,
    full_outer_join_all,
    skew_safe_join,
    union_by_name,
)
from ledgermill.sources.formats import CONTAINER, StatementFormat, describe
from ledgermill.sources.tables import LINE_SCHEMA
from ledgermill.tasks import FILES_PER_BATCH, flat_map

# The two drop folders of an account.
LOCKED = "locked"
UNLOCKED = "unlocked"

# Status values for extracted rows.
ROW = "row"
BAD_PAGE = "bad_page"
BAD_FILE = "bad_file"

SOURCE_FILE_COLUMNS = ("file_id", "account_id", "file_name")
CELL_ROWS_SCHEMA = f"{LINE_SCHEMA}, status string, cells array<string>, error string"
_UNLOCK_ATTEMPTS_SCHEMA = """
    file_id bigint, account_id bigint, file_name string, status string, password_no int,
    body_sha256 string, file_bytes binary"""


def filter_by_folder(files: DataFrame, folder: str) -> DataFrame:
    """Return all files in the given drop folder."""
    return files.where(F.col("folder") == folder)


def select_statement_files(files: DataFrame, folder: str) -> DataFrame:
    """Return the folder's files that have the statement extension, adding ``document_id``."""
    file_name = F.col("file_name")
    statements = filter_by_folder(files, folder).where(
        file_names.is_statement_file(file_name)
    )
    return statements.withColumn("document_id", file_names.strip_extension(file_name))


def with_content_summary(files: DataFrame) -> DataFrame:
    """Add the size, SHA-256 digest and PDF signature flag of ``file_bytes``."""
    return files.withColumns(
        {
            "size_bytes": F.octet_length("file_bytes").cast("bigint"),
            "content_sha256": F.sha2("file_bytes", 256),
            "is_pdf": is_pdf(),
        }
    )


def is_pdf() -> Column:
    """Check whether ``file_bytes`` starts with the PDF signature."""
    return F.startswith("file_bytes", F.lit(b"%PDF"))


def with_standard_names(
    files: DataFrame, naming_rule: Callable[[Column], Column] = file_names.standard_name
) -> DataFrame:
    """Add ``new_name`` and a ``renamed`` flag (``Y`` or ``N``)."""
    named_files = files.withColumn("new_name", naming_rule(F.col("file_name")))
    return named_files.withColumn(
        "renamed", F.expr("IF(new_name = file_name, 'N', 'Y')")
    )


def unlock(
    files: DataFrame,
    pending_files: DataFrame,
    passwords: DataFrame,
    file_format: StatementFormat = CONTAINER,
) -> DataFrame:
    """Try the account's passwords on each pending file, and assign names to the files that open.

    ``status`` is ``open``, ``unlocked``, ``no_password`` or ``unreadable``. Passwords are passed to
    the unlock task but never included in its output. ``document_id`` is the standard name plus a
    hash of the source file's identity, so files with the same standard name are all kept, and IDs
    do not depend on which other files have arrived.
    """
    # Join the file contents last so that they are shuffled at most once.
    file_passwords = pending_files.select(*SOURCE_FILE_COLUMNS).join(
        passwords, "account_id", "left"
    )
    candidates = files.join(file_passwords, list(SOURCE_FILE_COLUMNS)).select(
        *SOURCE_FILE_COLUMNS,
        "file_bytes",
        F.split(null_to_empty(F.col("pdf_passwords")), ","),
    )
    attempts = flat_map(
        candidates,
        partial(_unlock_file, file_format),
        _UNLOCK_ATTEMPTS_SCHEMA,
        FILES_PER_BATCH,
    )
    digest = F.substring(F.sha2(F.concat_ws("/", *SOURCE_FILE_COLUMNS), 256), 1, 24)
    document_id = F.concat_ws(
        "_", file_names.strip_extension(F.col("new_name")), digest
    )
    named_files = with_standard_names(attempts).withColumn("document_id", document_id)
    is_opened = F.isnotnull("file_bytes")
    return named_files.withColumns(
        {
            name: F.when(is_opened, F.col(name))
            for name in ("new_name", "renamed", "document_id")
        }
    )


def flag_name_collisions(attempts: DataFrame, existing_names: DataFrame) -> DataFrame:
    """Add ``name_clash``: true if the account's new name is duplicated or in ``existing_names``."""
    join_keys = ("account_id", "new_name")
    existing_keys = existing_names.select(
        "account_id", F.col("file_name").alias("new_name")
    )
    grouped_names = union_by_name(attempts.select(*join_keys), existing_keys).groupBy(
        *join_keys
    )
    return skew_safe_join(
        attempts,
        grouped_names.agg((F.count("*") > 1).alias("name_clash")),
        join_keys,
        "left",
    )


def with_file_identity(statements: DataFrame) -> DataFrame:
    """Add the columns that distinguish files with the same name, if they are missing.

    These are ``content_sha256`` and ``file_id``, which defaults to 0.
    """
    identity_columns = {
        "file_id": F.lit(0).cast("bigint"),
        "content_sha256": F.sha2("file_bytes", 256),
    }
    missing_columns = {
        name: column
        for name, column in identity_columns.items()
        if name not in statements.columns
    }
    return statements.withColumns(missing_columns)


def resolve_name_conflicts(
    incoming_files: DataFrame, file_log: DataFrame | None = None
) -> DataFrame:
    """Select one file per account and name, using only the files' identity columns.

    The lowest ``file_id`` takes precedence, regardless of arrival order. Ties go to a file that
    has already produced transactions, then to the incoming file with the lowest digest. Returns the
    selected files that still need to be read, and newly rejected files flagged with ``lost_name``.
    Rejected files that were read previously are also flagged with ``is_displaced``.
    """
    incoming_keys = incoming_files.select(
        *STATEMENT_FILE_KEY, F.lit(True).alias("has_arrived")
    )
    if file_log is None:
        file_log = incoming_keys.limit(0).selectExpr(
            "*", "false AS lost_name", "0 AS transaction_count"
        )
    history_columns = alias_columns(
        had_lost=F.col("lost_name"), is_done=F.col("transaction_count") > 0
    )
    candidates = full_outer_join_all(
        STATEMENT_FILE_KEY,
        incoming_keys,
        file_log.select(*STATEMENT_FILE_KEY, *history_columns),
    )

    is_processed = F.col("is_done").eqNullSafe(True)
    was_rejected = F.col("had_lost")
    order_by = ("file_id", is_processed.desc(), F.desc("has_arrived"), "content_sha256")
    is_outranked = (
        F.row_number().over(Window.partitionBy(*STATEMENT_KEY).orderBy(*order_by)) > 1
    )
    is_rejected = F.col("lost_name")
    needs_update = F.when(is_rejected, ~was_rejected.eqNullSafe(True)).otherwise(
        F.col("has_arrived") & ~is_processed
    )
    is_displaced = (is_rejected & was_rejected.isNotNull()).alias("is_displaced")
    resolved = candidates.withColumn("lost_name", is_outranked)
    return resolved.where(needs_update).select(
        *STATEMENT_FILE_KEY, is_rejected, is_displaced
    )


def extract_cell_rows(
    statements: DataFrame, file_format: StatementFormat = CONTAINER
) -> DataFrame:
    """Extract every table row with its position, plus an error row per unreadable page or file."""
    files = statements.select("account_id", "document_id", "file_bytes")
    return flat_map(files, partial(_extract_file, file_format), CELL_ROWS_SCHEMA)


def _unlock_file(
    file_format: StatementFormat,
    file_id: int,
    account_id: int,
    file_name: str,
    content: bytes,
    passwords: list[str],
) -> Iterator[tuple]:
    source_key = (file_id, account_id, file_name)
    try:
        opened_file = file_format.unlock(content, passwords)
    except file_format.errors:
        yield (*source_key, "unreadable", None, None, None)
        return
    if opened_file is None:
        yield (*source_key, "no_password", None, None, None)
    else:
        status = "open" if opened_file.password_no is None else "unlocked"
        digest = hashlib.sha256(opened_file.body).hexdigest()
        yield (
            *source_key,
            status,
            opened_file.password_no,
            digest,
            opened_file.content,
        )


def _extract_file(
    file_format: StatementFormat, account_id: int, document_id: str, content: bytes
) -> Iterator[tuple]:
    try:
        pages = file_format.pages(content)
    except file_format.errors as error:
        yield account_id, document_id, 0, 0, 0, BAD_FILE, None, describe(error)
        return
    for page_no, page in enumerate(pages, start=1):
        if page.error is not None:
            yield account_id, document_id, page_no, 0, 0, BAD_PAGE, None, page.error
        for table_no, table in enumerate(page.tables, start=1):
            for row_no, cells in enumerate(table, start=1):
                yield account_id, document_id, page_no, table_no, row_no, ROW, cells, None
