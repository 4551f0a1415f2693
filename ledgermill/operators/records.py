"""The transaction record as flat fields, each of which a search can test or group by."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions import classify
from ledgermill.functions.money import AMOUNT_TYPE
from ledgermill.functions.text import first_match
from ledgermill.operators import enrich
from ledgermill.relational import ensure_min_parallelism
from ledgermill.rules import Settings
from ledgermill.sources.scratch import Scratch

# The name, and the only value, of the group of a search that is not split by any field.
ALL = "all"

_STORED_FIELDS = {
    "document_id": "string",
    "txn_date": "date",
    "description": "string",
    "category": "string",
    **dict.fromkeys(("debit", "credit", "balance"), AMOUNT_TYPE),
}
_DATE_AND_AMOUNT_FIELDS = {
    **dict.fromkeys(("month_year", "quarter", "day_of_week", "amount_range"), "string"),
    **dict.fromkeys(("is_weekend", "is_debit", "is_credit"), "boolean"),
}
_TEXT_DERIVED_FIELDS = {
    "is_recurring": "boolean",
    **dict.fromkeys(("bank_name", "payment_method", "transaction_category"), "string"),
    **dict.fromkeys(("details_kind", *enrich.COUNTERPARTY_FIELDS), "string"),
}
FIELD_TYPES = _STORED_FIELDS | _DATE_AND_AMOUNT_FIELDS | _TEXT_DERIVED_FIELDS

_BASE_COLUMNS = ("txn_id", "account_id", "txn_date", "category", "debit", "credit")


def has_expensive_fields(names: Collection[str]) -> bool:
    """Whether any of these fields has to be worked out from text."""
    return not _TEXT_DERIVED_FIELDS.keys().isdisjoint(names)


def with_fields(
    ledger: DataFrame, names: Collection[str], settings: Settings, scratch: Scratch
) -> DataFrame:
    """Each row's id, account, date, category and amounts, and the named fields.

    Searches read their records several times, so fields that are costly to derive are staged.
    """
    rows = ledger.select("txn_id", "account_id", *_STORED_FIELDS)
    wanted = dict.fromkeys((*_BASE_COLUMNS, *names))
    if not has_expensive_fields(names):
        return rows.withColumns(
            enrich.calendar_columns() | enrich.amount_columns()
        ).select(*wanted)
    bank = classify.bank_name("document_id", settings).alias("bank_name")
    whole = enrich.enrich(ensure_min_parallelism(rows), settings).select(
        "*", "counterparty.*", bank
    )
    return scratch.stage(whole.select(*wanted))


def get_field_value(name: Column, fields: Collection[str], no_value: str) -> Column:
    """The text of the one of ``fields`` with this name, or ``no_value`` where it is null.

    All of ``fields`` travel with the rows up to here, so give only those that can be named.
    """
    cases = ((name == own, F.col(own).cast("string")) for own in fields)
    return F.coalesce(first_match(cases, ALL), F.lit(no_value))
