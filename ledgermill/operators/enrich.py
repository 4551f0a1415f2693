"""Derive the full transaction record from a line's date, description and amounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions import classify, counterparty, dates
from ledgermill.functions.counterparty import ParsedDescription
from ledgermill.functions.money import amount_range
from ledgermill.functions.text import first_match
from ledgermill.relational import filter_without_pushdown, record
from ledgermill.rules import Settings

COUNTERPARTY_FIELDS = (
    "details_source",
    "send_to",
    "transaction_id",
    "recipient_name",
    "recipient_bank",
    "banking_type",
    "atm_name",
    "terminal_id",
    "reference_id",
    "atm_location",
    "cheque_number",
    "cheque_bank",
)

# No description format uses more than this many fields.
_MAX_PARSED_FIELDS = 6
_TEMP_COLUMNS = ("_text", "_fields", "_kind")


def enrich(lines: DataFrame, settings: Settings) -> DataFrame:
    """Add calendar fields, flags, amount range, payment method, category and counterparty.

    Does not trigger a shuffle.
    """
    lines, parsed = _parse_description(lines)
    description_columns = {
        "is_recurring": classify.is_recurring(parsed.text, settings),
        "payment_method": classify.payment_method(parsed.text),
        "transaction_category": classify.category(parsed.text, settings),
        "counterparty": _build_counterparty(parsed, settings.personal_keywords),
    }
    derived_columns = calendar_columns() | amount_columns() | description_columns
    return lines.withColumns(derived_columns).drop(*_TEMP_COLUMNS)


def with_counterparty(lines: DataFrame, personal_keywords: Sequence[str]) -> DataFrame:
    """Add only the ``counterparty`` struct, which is null if the description has no counterparty.

    Fields that do not apply to the transaction type are null; present but empty fields stay empty.
    """
    lines, parsed = _parse_description(lines)
    enriched = lines.withColumn(
        "counterparty", _build_counterparty(parsed, personal_keywords)
    )
    return enriched.drop(*_TEMP_COLUMNS)


def flatten_counterparty(transactions: DataFrame) -> DataFrame:
    """Replace the ``counterparty`` struct with its main fields, for consumers of flat tables."""
    main_fields = ("details_kind", "details_source", "send_to", "recipient_name")
    flattened = transactions.select(
        "*", *(f"counterparty.{name}" for name in main_fields)
    )
    return flattened.drop("counterparty")


def calendar_columns() -> dict[str, Column]:
    """Return the calendar columns derived from ``txn_date``."""
    return {
        "month_year": dates.month_label("txn_date"),
        "quarter": dates.quarter_label("txn_date"),
        "day_of_week": dates.day_name("txn_date"),
        "is_weekend": dates.is_weekend("txn_date"),
    }


def amount_columns() -> dict[str, Column]:
    """Return the debit and credit flags and the amount range. Both flags, or neither, can be true."""
    debit, credit = F.col("debit"), F.col("credit")
    return {
        "is_debit": debit > 0,
        "is_credit": credit > 0,
        "amount_range": amount_range(debit, credit),
    }


def parse_upi_lines(
    lines: DataFrame, personal_keywords: Sequence[str] = ()
) -> DataFrame:
    """Return the UPI payments, with their details as top-level columns."""
    lines, parsed = _parse_description(lines, only="upi")
    details = counterparty.extract_upi_fields(parsed, personal_keywords)
    return lines.withColumns(details).drop(*_TEMP_COLUMNS)


def parse_transfer_lines(lines: DataFrame) -> DataFrame:
    """Return the bank transfers, with their details as top-level columns."""
    lines, parsed = _parse_description(lines, only="transfer")
    return lines.withColumns(counterparty.extract_transfer_fields(parsed)).drop(
        *_TEMP_COLUMNS
    )


def parse_atm_lines(lines: DataFrame) -> DataFrame:
    """Return the ATM withdrawals. Those missing required fields are kept, with null details."""
    lines, parsed = _parse_description(lines, only="atm")
    is_complete = counterparty.has_required_atm_fields(parsed)
    fields = counterparty.extract_atm_fields(parsed)
    details = {name: F.when(is_complete, value) for name, value in fields.items()}
    return lines.withColumns({"is_complete": is_complete, **details}).drop(
        *_TEMP_COLUMNS
    )


def parse_cheque_lines(lines: DataFrame) -> DataFrame:
    """Return the cheques, with their details as top-level columns."""
    lines, parsed = _parse_description(lines, only="cheque")
    return lines.withColumns(counterparty.extract_cheque_fields(parsed)).drop(
        *_TEMP_COLUMNS
    )


def flag_malformed_atm_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_broken_atm``, which is true for ATM withdrawals missing required fields."""
    lines, parsed = _parse_description(lines)
    return lines.withColumn("is_broken_atm", _is_malformed_atm(parsed)).drop(
        *_TEMP_COLUMNS
    )


def _parse_description(
    lines: DataFrame, only: str | None = None
) -> tuple[DataFrame, ParsedDescription]:
    """Uppercase and split the description once, optionally filtering to one transaction type."""
    parsed = ParsedDescription(F.col("_text"), F.col("_fields"))
    lines = lines.withColumn("_text", F.upper("description"))
    lines = lines.withColumn(
        "_kind", counterparty.classify_transaction_type(parsed.text)
    )
    if only:
        lines = filter_without_pushdown(lines, F.col("_kind") == only)
    return (
        lines.withColumn("_fields", F.split(parsed.text, "/", _MAX_PARSED_FIELDS + 1)),
        parsed,
    )


def _is_malformed_atm(parsed: ParsedDescription) -> Column:
    return F.col("_kind").eqNullSafe("atm") & ~counterparty.has_required_atm_fields(
        parsed
    )


def _build_counterparty(
    parsed: ParsedDescription, personal_keywords: Sequence[str]
) -> Column:
    txn_type = F.col("_kind")
    fields_by_type = (
        (txn_type == "upi", counterparty.extract_upi_fields(parsed, personal_keywords)),
        (txn_type == "transfer", counterparty.extract_transfer_fields(parsed)),
        (txn_type == "atm", counterparty.extract_atm_fields(parsed)),
        (txn_type == "cheque", counterparty.extract_cheque_fields(parsed)),
    )
    details = {
        name: first_match(
            (condition, fields[name])
            for condition, fields in fields_by_type
            if name in fields
        )
        for name in COUNTERPARTY_FIELDS
    }
    has_counterparty = txn_type.isNotNull() & ~_is_malformed_atm(parsed)
    return F.when(has_counterparty, record(details_kind=txn_type, **details))
