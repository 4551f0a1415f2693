"""Extract counterparty details from a bank's ``/``-delimited transaction description."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.keywords import has_keyword
from ledgermill.functions.text import (
    SPACE,
    contains_any,
    extract,
    first_match,
    null_to_empty,
    starts_with_any,
    strip,
    title_case,
)
from ledgermill.rules import PERSONAL

MERCHANT = "MERCHANT"

# Codes that banks use in transaction descriptions.
TRANSFER_SCHEMES = ("NEFT", "IMPS", "RTGS")
TRANSFER_CHANNELS = {"MB": "Mobile Banking", "IB": "Internet Banking"}
CHEQUE_MARKERS = ("CHQ", "CHEQUE")
UPI_PERSON_CODE = "P2P"
UPI_MERCHANT_CODES = ("P2M", "P2A")
ATM_TERMINAL_MARKER = "AXIS"


class ParsedDescription(NamedTuple):
    """An uppercase description and its ``/``-delimited fields."""

    text: Column
    fields: Column

    def field(self, index: int) -> Column:
        """Return the field at the zero-based ``index``, or an empty string if out of range."""
        return null_to_empty(F.get(self.fields, index))


def classify_transaction_type(text: Column) -> Column:
    """Return the first matching type (``upi``, ``transfer``, ``atm``, ``cheque``), or null."""
    return (
        F.when(text.startswith("UPI/") | text.contains("/UPI"), "upi")
        .when(text.contains("/") & contains_any(text, TRANSFER_SCHEMES), "transfer")
        .when(text.contains("ATM-"), "atm")
        .when(contains_any(text, CHEQUE_MARKERS), "cheque")
    )


def extract_upi_fields(
    description: ParsedDescription, personal_keywords: Sequence[str]
) -> dict[str, Column]:
    """Extract UPI payment fields. A personal keyword takes precedence over a merchant code."""
    code = description.field(1)
    name = description.field(3)
    is_personal = (
        code.startswith(UPI_PERSON_CODE)
        | has_keyword(name, personal_keywords)
        | has_keyword(code, personal_keywords)
    )
    is_merchant = starts_with_any(code, UPI_MERCHANT_CODES)
    return {
        "details_source": description.field(0),
        "send_to": F.when(is_personal, PERSONAL)
        .when(is_merchant, MERCHANT)
        .otherwise(""),
        "transaction_id": description.field(2),
        "recipient_name": title_case(strip(name)),
        "recipient_bank": title_case(strip(description.field(5))),
    }


def extract_transfer_fields(description: ParsedDescription) -> dict[str, Column]:
    """Extract bank transfer fields."""
    channel_cases = (
        (description.field(1) == code, name) for code, name in TRANSFER_CHANNELS.items()
    )
    return {
        "details_source": description.field(0),
        "banking_type": first_match(channel_cases, "Other Transfer"),
        "transaction_id": description.field(2),
        "recipient_name": title_case(strip(description.field(3))),
        "recipient_bank": title_case(strip(description.field(4))),
    }


def has_required_atm_fields(description: ParsedDescription) -> Column:
    """Check whether an ATM withdrawal has all the fields required by its format."""
    return F.size(description.fields) >= F.when(
        _has_terminal_marker(description), 5
    ).otherwise(3)


def extract_atm_fields(description: ParsedDescription) -> dict[str, Column]:
    """Extract the fields of a complete ATM withdrawal, which has a terminal id or an ATM name."""
    has_terminal = _has_terminal_marker(description)
    field_1, field_2, field_4 = (strip(description.field(index)) for index in (1, 2, 4))
    return {
        "details_source": F.lit("ATM"),
        "atm_name": F.when(has_terminal, "").otherwise(field_1),
        "terminal_id": F.when(has_terminal, field_1).otherwise(""),
        "reference_id": F.when(has_terminal, field_2).otherwise(""),
        "atm_location": F.when(has_terminal, field_4).otherwise(field_2),
    }


def extract_cheque_fields(description: ParsedDescription) -> dict[str, Column]:
    """Extract cheque fields. The cheque number is only parsed after the ``CHQ`` marker."""
    bank_candidates = (
        extract(description.text, f"{marker}{SPACE}*+[0-9]++{SPACE}*+([A-Z]+)")
        for marker in CHEQUE_MARKERS
    )
    return {
        "details_source": F.lit("CHEQUE"),
        "cheque_number": extract(description.text, f"CHQ{SPACE}*+([0-9]+)"),
        "cheque_bank": F.initcap(F.coalesce(*bank_candidates)),
    }


def _has_terminal_marker(description: ParsedDescription) -> Column:
    return description.field(0).contains(ATM_TERMINAL_MARKER)
