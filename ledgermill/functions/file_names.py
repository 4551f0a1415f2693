"""Build file names for mail attachments and standardize statement names by bank and month."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.dates import (
    MONTH_NAMES,
    MONTH_PATTERN,
    month_name,
    month_number,
)
from ledgermill.functions.text import SPACE, extract, null_to_empty

STATEMENT_EXTENSION = ".pdf"
MAX_NAME_BYTES = 255

# Patterns for the statement period in a lowercase file name.
_NAMED_MONTH_PATTERN = f"({MONTH_PATTERN})[-{SPACE}]*+([0-9]{{2,4}})"
_YEAR_MONTH_PATTERN = "([0-9]{4})[-/]([0-9]{2})"
_MONTH_YEAR_PATTERN = r"(?<![\p{L}0-9_])([0-9]{2})[-/]([0-9]{2,4})"
_FULL_MONTH_PATTERN = f"({'|'.join(MONTH_NAMES)}){SPACE}++([0-9]{{4}})"
_DATE_RANGE_PATTERN = "[0-9]{2}-([0-9]{2})-([0-9]{4})to[0-9]{2}-[0-9]{2}-[0-9]{4}"

# Match months 1-12 of 2000-2099, after the scan has replaced each candidate's separator with "X".
_SCAN_REPLACEMENT = "$1X$2"
_VALID_YEAR_MONTH_PATTERN = "(20[0-9]{2})X(0[1-9]|1[0-2])"
_VALID_MONTH_YEAR_PATTERN = "(0[1-9]|1[0-2])X(20[0-9]{2}|[0-9]{2}(?![0-9]))"


def is_statement_file(name: Column) -> Column:
    """Check whether the name ends with the statement extension (lowercase only)."""
    return name.endswith(STATEMENT_EXTENSION)


def is_valid_file_name(name: Column) -> Column:
    """Check whether the name is a valid file name on the file system."""
    is_within_limit = F.octet_length(name) <= MAX_NAME_BYTES
    return is_within_limit & ~name.rlike(r"[/\x00]") & ~name.isin("", ".", "..")


def strip_extension(name: Column) -> Column:
    """Remove the extension from a statement file name."""
    return F.substring(name, 1, F.length(name) - len(STATEMENT_EXTENSION))


def build_attachment_name(bank: Column, subject: Column, date_stamp: Column) -> Column:
    """Build ``<bank>_<subject>_<date>.pdf``, sanitizing path separators in the subject and date."""
    subject = F.replace(null_to_empty(subject), F.lit(":"))
    suffix = F.translate(
        F.concat_ws("_", subject, null_to_empty(date_stamp)), "/\\", "__"
    )
    return F.concat(bank, F.lit("_"), suffix, F.lit(STATEMENT_EXTENSION))


def iso_date_stamp(received_at: Column) -> Column:
    """Return the date part of an ISO timestamp string, without time zone conversion."""
    return F.substring(received_at, 1, 10)


def header_date_stamp(header: Column) -> Column:
    """Convert a mail ``Date`` header such as ``Fri, 02 May 2025 08:00`` to ``Fri_02_May_2025``."""
    return F.translate(F.substring(header, 1, 16), " ,", "_")


def standard_name(name: Column) -> Column:
    """Standardize a file name using the month it contains; leave it unchanged if there is none.

    A month name takes precedence. Otherwise, use the first valid ``2025-04`` or the first valid
    ``04-25`` / ``04-2025``, whichever appears earlier. Each numeric format is scanned separately,
    and an invalid match still consumes its digits, so matches are marked in place before they are
    validated.
    """
    text = F.lower(strip_extension(name))
    named_period = _format_period(
        month_number(extract(text, _NAMED_MONTH_PATTERN, 1)),
        extract(text, _NAMED_MONTH_PATTERN, 2),
    )
    first_numeric_match = F.least(
        _find_first_valid_period(
            text,
            _YEAR_MONTH_PATTERN,
            _VALID_YEAR_MONTH_PATTERN,
            month_group=2,
            year_group=1,
        ),
        _find_first_valid_period(
            text,
            _MONTH_YEAR_PATTERN,
            _VALID_MONTH_YEAR_PATTERN,
            month_group=1,
            year_group=2,
        ),
    )
    return _build_statement_name(
        name, F.coalesce(named_period, first_numeric_match["period"])
    )


def standard_name_from_range(name: Column) -> Column:
    """Stricter ``standard_name``: use a full month name and year, else a date range's start."""
    text = F.lower(strip_extension(name))
    named_period = _format_period(
        month_number(extract(text, _FULL_MONTH_PATTERN, 1)),
        extract(text, _FULL_MONTH_PATTERN, 2),
    )
    range_period = _format_period(
        extract(text, _DATE_RANGE_PATTERN, 1).cast("int"),
        extract(text, _DATE_RANGE_PATTERN, 2),
    )
    return _build_statement_name(name, F.coalesce(named_period, range_period))


def _find_first_valid_period(
    text: Column,
    scan_pattern: str,
    valid_pattern: str,
    month_group: int,
    year_group: int,
) -> Column:
    marked = F.regexp_replace(text, scan_pattern, _SCAN_REPLACEMENT)
    offset = F.regexp_instr(marked, F.lit(valid_pattern))
    month = extract(marked, valid_pattern, month_group)
    year = extract(marked, valid_pattern, year_group)
    period = _format_period(month.cast("int"), year)
    return F.when(offset > 0, F.struct(offset.alias("offset"), period.alias("period")))


def _format_period(month: Column, year: Column) -> Column:
    century = F.when(F.length(year) == 2, "20").otherwise("")
    return F.concat(month_name(month), F.lit("_"), century, year)


def _build_statement_name(name: Column, period: Column) -> Column:
    bank = F.substring_index(name, "_", 1)
    return F.coalesce(
        F.concat(bank, F.lit("bank_statement_"), period, F.lit(STATEMENT_EXTENSION)),
        name,
    )
