"""Append, replace and delete statements in the ingested ledger.

A statement's months are recorded in the ``statement_months`` index before its rows are written, so
only indexed statements can have stored rows, and only in the indexed months of their account's
bucket. No other partition is read or rewritten, and each write can be retried after an interruption.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgermill.keys import LINE_KEY, STATEMENT_KEY
from ledgermill.operators.parsing import to_transactions
from ledgermill.relational import find_new_rows, union_by_name
from ledgermill.rules import Settings
from ledgermill.sources.layout import with_bucket, with_ledger_partition
from ledgermill.sources.scratch import Scratch
from ledgermill.sources.store import StoredTable
from ledgermill.sources.warehouse import IngestTarget


class ParsedStatements(NamedTuple):
    """The accepted lines of a batch of statements, and its rejected rows, pages and files."""

    lines: DataFrame
    rejected: DataFrame


def append_new_statements(
    parsed: ParsedStatements, settings: Settings, target: IngestTarget
) -> None:
    """Append statements known to have no stored rows, without reading any existing table."""
    _append_parsed(parsed, _get_statement_months(parsed), settings, target)


def append_missing_rows(
    parsed: ParsedStatements, settings: Settings, target: IngestTarget, scratch: Scratch
) -> None:
    """Append the lines and rejected rows that are not stored yet."""
    statement_months = _get_statement_months(parsed)
    if (index_entries := _notes(statement_months, target, scratch)) is not None:
        statement_months = statement_months.subtract(
            index_entries.select(statement_months.columns)
        )
        parsed = ParsedStatements(
            find_new_rows(
                _read_affected_partitions(target.transactions, index_entries),
                parsed.lines,
                LINE_KEY,
            ),
            find_new_rows(
                _read_affected_partitions(target.rejected_rows, index_entries),
                parsed.rejected,
                LINE_KEY,
            ),
        )
    _append_parsed(parsed, statement_months, settings, target)


def replace(
    statements: DataFrame,
    parsed: ParsedStatements,
    settings: Settings,
    target: IngestTarget,
    scratch: Scratch,
) -> None:
    """Replace the stored content of the given statements with ``parsed``.

    Lines are replaced atomically. A statement with no accepted lines keeps its existing lines, and
    only its rejected rows are replaced.
    """
    if (index_entries := _notes(statements, target, scratch)) is None:
        append_new_statements(parsed, settings, target)
        return
    statement_months = _get_statement_months(parsed)
    reissued = parsed.lines.select(*STATEMENT_KEY).distinct()
    target.statement_months.append(
        statement_months.subtract(index_entries.select(statement_months.columns))
    )
    transactions = with_bucket(to_transactions(parsed.lines, settings))
    _replace_statement_rows(
        target.transactions,
        index_entries.join(reissued, list(STATEMENT_KEY)),
        transactions,
    )
    _replace_statement_rows(
        target.rejected_rows, index_entries, with_bucket(parsed.rejected)
    )


def delete_statements(
    statements: DataFrame, target: IngestTarget, scratch: Scratch
) -> None:
    """Delete all transactions and rejected rows of the given statements."""
    if (index_entries := _notes(statements, target, scratch)) is not None:
        _replace_statement_rows(target.transactions, index_entries)
        _replace_statement_rows(target.rejected_rows, index_entries)


def _get_statement_months(parsed: ParsedStatements) -> DataFrame:
    """Return the distinct months of each statement's lines, plus a null month for rejected rows."""
    line_months = with_ledger_partition(parsed.lines).select(
        *STATEMENT_KEY, "month_year"
    )
    return union_by_name(line_months, parsed.rejected.select(*STATEMENT_KEY)).distinct()


def _notes(
    statements: DataFrame, target: IngestTarget, scratch: Scratch
) -> DataFrame | None:
    """Return the indexed months and buckets of the statements, or ``None`` if there are none."""
    if not target.statement_months.paths():
        return None
    matched = target.statement_months.read().join(
        statements, list(STATEMENT_KEY), "left_semi"
    )
    index_entries = scratch.stage(with_bucket(matched))
    return None if index_entries.isEmpty() else index_entries


def _read_affected_partitions(
    table: StoredTable, index_entries: DataFrame
) -> DataFrame:
    return table.read().where(
        table.layout.is_in(table.layout.partitions_of(index_entries))
    )


def _append_parsed(
    parsed: ParsedStatements,
    statement_months: DataFrame,
    settings: Settings,
    target: IngestTarget,
) -> None:
    target.statement_months.append(statement_months)
    # Repartition before enrichment, so the shuffled rows are narrow and range sampling skips it.
    repartitioned = target.transactions.layout.deal(with_ledger_partition(parsed.lines))
    target.transactions.append(to_transactions(repartitioned, settings), is_dealt=True)
    target.rejected_rows.append(with_bucket(parsed.rejected))


def _replace_statement_rows(
    table: StoredTable, index_entries: DataFrame, *incoming: DataFrame
) -> None:
    """Rewrite the indexed partitions, dropping the indexed statements and adding ``incoming``."""
    partitions = table.layout.partitions_of(index_entries)
    existing = table.read().where(table.layout.is_in(partitions))
    retained = existing.join(index_entries, list(STATEMENT_KEY), "left_anti")
    table.replace_partitions(union_by_name(retained, *incoming), partitions)
