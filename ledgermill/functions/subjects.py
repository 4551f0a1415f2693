"""Parse the subject of a question, such as "groceries" or "weekend card payments", into filters.

A subject made up entirely of known terms maps to field filters. Any other subject, such as a
merchant name, is treated as literal search text. Subjects are expected in uppercase.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.dates import DAY_NAMES
from ledgermill.functions.money import AMOUNT_RANGES, LARGEST_RANGE
from ledgermill.functions.text import collection_literal
from ledgermill.rules import CATEGORIES, PAYMENT_METHODS

# Synonyms by field and value. Labels already match their own name and need no entry.
_SYNONYMS = {
    "category": {
        "GROCERY": ("groceries",),
        "TRANSPORT": ("transportation",),
        "HEALTHCARE": ("health care",),
        "RESTAURANTS": ("eating out",),
        "FRUITS_VEGETABLES": ("fruits and vegetables",),
        "INTEREST_INCOME": ("interest",),
        "LOAN_PAYMENT": ("loans", "loan payments"),
        "CREDIT_CARD_PAYMENT": ("credit card payments", "credit card bills"),
        "SUBSCRIPTION_SERVICES": ("subscriptions",),
        "UTILITY_BILLS": ("utilities",),
        "FOODS_DRINKS": ("food and drink", "food and drinks"),
    },
    "payment_method": {
        "CARD_PAYMENT": ("card", "debit card"),
        "ATM": ("atm withdrawals", "cash withdrawals"),
        "BANK_TRANSFER": ("bank transfers", "transfers"),
        "CHEQUE": ("cheques",),
        "ONLINE_BANKING": ("net banking",),
    },
    "is_debit": {"true": ("debit", "debits", "withdrawals", "outgoings", "outgoing")},
    "is_credit": {
        "true": ("credit", "credits", "income", "earnings", "deposits", "incoming")
    },
    "is_weekend": {"true": ("weekend", "weekends"), "false": ("weekday", "weekdays")},
    "is_recurring": {"true": ("recurring",), "false": ("non-recurring", "one-off")},
    "send_to": {"MERCHANT": ("merchant",)},
}
_FIELD_LABELS = {
    "category": CATEGORIES,
    "payment_method": dict(PAYMENT_METHODS),
    "amount_range": (*dict(AMOUNT_RANGES), LARGEST_RANGE),
    "day_of_week": DAY_NAMES,
}
_TERM_FILTERS = {
    **{
        label.replace("_", " ").upper(): {"field": field, "value": label}
        for field, labels in _FIELD_LABELS.items()
        for label in labels
    },
    **{
        synonym.upper(): {"field": field, "value": value}
        for field, values in _SYNONYMS.items()
        for value, synonyms in values.items()
        for synonym in synonyms
    },
}
SUBJECT_FIELDS = tuple(_SYNONYMS | _FIELD_LABELS)

_TERM_PATTERN = f"(?:{'|'.join(sorted(_TERM_FILTERS, key=len, reverse=True))})(?![^ ])"
# Stopwords count as known terms but add no filter.
_STOPWORD_PATTERN = (
    "(?:ALL|MY|THE|ANYTHING|EVERYTHING|TRANSACTIONS?|RECORDS?|PAYMENTS|PURCHASES|EXPENSES|AMOUNTS?"
    "|SPENT|SPEND|SPENDINGS?)(?![^ ])"
)
_TRAILING_WORD_PATTERN = " (PAYMENTS|SPEND|SPENDINGS?|EXPENSES)$"
_KNOWN_TERM_PATTERN = f"(?:{_TERM_PATTERN}|{_STOPWORD_PATTERN})"
_EXCLUSION_PATTERN = "EXCEPT|EXCLUDING|WITHOUT|NOT|BUT|OTHER THAN"
# Patterns that identify a subject as an unsupported filter condition rather than a merchant name.
_CONDITION_PATTERNS = (
    "[,₹]",
    rf"\b({_EXCLUSION_PATTERN}) {_KNOWN_TERM_PATTERN}",
    rf"^{_KNOWN_TERM_PATTERN} ({_EXCLUSION_PATTERN}|OR|BY|PER|IN|ON|AT|OF|FOR|FROM|TO|SINCE|BEFORE|AFTER|DURING) ",
    rf"^{_KNOWN_TERM_PATTERN} AND {_KNOWN_TERM_PATTERN}",
    r"\b(ABOVE|BELOW|OVER|UNDER|THAN) [0-9]",
    r"\b(LAST|PAST|THIS|NEXT|PER|EVERY)( \w+)? (DAY|WEEK|MONTH|QUARTER|YEAR)S?\b",
    rf"\b(AVERAGE|WEEKLY|MONTHLY|YEARLY|TOP( [0-9]+)?|(LARG|SMALL|BIGG|LAT|EARLI)EST) {_KNOWN_TERM_PATTERN}",
    r"\bDID I\b| (IN|ON|OF|FOR|FROM|TO|AND|OR|AGO|Q[1-4])$",
)


def has_only_known_terms(subject: Column) -> Column:
    """Check whether the subject contains only known terms; true for an empty subject."""
    return _replace_underscores(subject).rlike(f"^(?:{_KNOWN_TERM_PATTERN} ?)*+$")


def extract_field_filters(subject: Column) -> Column:
    """Return a ``field`` and string ``value`` per term; empty if the subject has unknown terms."""
    terms = F.regexp_extract_all(
        _replace_underscores(subject), F.lit(f"(?<![^ ]){_TERM_PATTERN}"), 0
    )
    filter_by_term = collection_literal(
        _TERM_FILTERS, "map<string, struct<field: string, value: string>>"
    )
    filter_terms = F.when(has_only_known_terms(subject), terms).otherwise(
        collection_literal([])
    )
    return F.transform(filter_terms, lambda term: filter_by_term[term])


def get_search_text(subject: Column) -> Column:
    """Return the text to search descriptions for, or null if the subject has only known terms."""
    return F.when(
        ~has_only_known_terms(subject),
        F.regexp_replace(subject, _TRAILING_WORD_PATTERN, ""),
    )


def is_condition(subject: Column) -> Column:
    """Check whether the subject looks like a condition, e.g. "groceries over 500"."""
    return subject.rlike("|".join(_CONDITION_PATTERNS))


def _replace_underscores(subject: Column) -> Column:
    return F.translate(subject, "_", " ")
