"""Parse natural-language questions into searches, in bulk and using only column expressions.

A question consists of a prefix, a subject and a period, plus clauses such as "paid by UPI" or "the
5 largest". The clauses are extracted first, and the remaining text must parse completely. Otherwise
the question is rejected, since an unparsed word could be a condition that changes the result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions import dates, periods, subjects
from ledgermill.functions.money import AMOUNT_RANGES, LARGEST_RANGE, TOTAL
from ledgermill.functions.text import (
    SPACE,
    first_match,
    collection_literal,
    null_to_empty,
)
from ledgermill.operators.criteria import SORT_ORDERS
from ledgermill.operators.records import FIELD_TYPES
from ledgermill.relational import record
from ledgermill.rules import EARNED_CATEGORIES, OTHER, PAYMENT_METHODS

LIST = "list"
SUM = "sum"
MONTHLY_AVERAGE = "monthly_average"

# Supported intents and the question prefixes that select them.
_PREFIXES_BY_INTENT = {
    LIST: ("list", "list all", "pull up", "show", "show me", "show my", "get", "find"),
    SUM: (
        "how much",
        "how much went on",
        "how much did i spend on",
        "how much did i spend",
        "add up",
        "total",
        "total for",
        "total spent on",
        "sum of",
        "average",
        "what did i spend",
        "what did i spend on",
        "what is the total spending on",
        "what was my total for",
        "total spending on",
        "total spend on",
        "total expenses on",
        "total amount spent on",
        "what is the total",
        "what is my total",
        "what was my total",
    ),
    MONTHLY_AVERAGE: ("average monthly", "monthly average", "monthly average of"),
}
_INTENT_BY_PREFIX = {
    prefix: intent
    for intent, prefixes in _PREFIXES_BY_INTENT.items()
    for prefix in prefixes
}

# Maps user-facing terms to the fields that totals can be grouped by.
_GROUP_FIELDS = {
    "CATEGORY": "category",
    "MONTH": "month_year",
    "QUARTER": "quarter",
    "DAY": "day_of_week",
    "DATE": "txn_date",
    "SHOP": "recipient_name",
    "RECIPIENT": "recipient_name",
    "BANK": "bank_name",
    "PAYMENT METHOD": "payment_method",
    "METHOD": "payment_method",
    "SIZE": "amount_range",
}
_METHOD_PATTERN = "|".join([*dict(PAYMENT_METHODS), OTHER]).replace("_", " ")
_AMOUNT_RANGE_PATTERN = "|".join([*dict(AMOUNT_RANGES), LARGEST_RANGE]).replace(
    "_", " "
)
_NUMBER_PATTERN = "([0-9]++(?:[,.][0-9]++)*+)"

# Each clause's first capture group is its value. A recipient name extends to the next comma, so it
# is extracted first.
_RECIPIENT_PATTERN = r"(?i),? ?\bpaid to ([^,]*[^, ])"
_CLAUSE_PATTERNS = {
    "methods": f"paid by ({_METHOD_PATTERN})",
    "days": "on (weekends|weekdays)",
    "sizes": f"({_AMOUNT_RANGE_PATTERN}) amounts",
    "marks": "(recurring only|credits only|money in as well|did i (?:get|receive|earn))",
    "minimums": rf"(?:from ₹(?=\S+ up)|at least ₹?){_NUMBER_PATTERN}(?: up(?! to))?",
    "maximums": f"(?:up to ₹|at most ₹?){_NUMBER_PATTERN}",
    "rankings": f"(?:the|my) ([0-9]+ (?:{'|'.join(SORT_ORDERS)}))",
    "groupings": f"(?:by|per) ({'|'.join(_GROUP_FIELDS)})",
}
# A clause ends where a time period or another clause begins. Otherwise the text is treated as part
# of a name, as in "Day By Day Mart".
_CLAUSE_END_PATTERN = (
    r"(?= ?,|$| [0-9]| (?:ever|lately|recently|in|on|of|for|from|during|over|between|since|back"
    "|after|before|up|until|last|past|this|the|my|by|per|paid|at|did|recurring|credits|money"
    rf"|payments|transactions|expenses|{_AMOUNT_RANGE_PATTERN}|{dates.MONTH_PATTERN})\b)"
)
_PREFIX_PATTERN = "|".join(sorted(_INTENT_BY_PREFIX, key=len, reverse=True))
_QUESTION_PATTERN = f"(?i)^({_PREFIX_PATTERN})?(?: |^|$)(.*?) ?((?<![^ ])(?:{periods.PERIOD_PATTERN}))?$"


def parse_questions(questions: DataFrame) -> DataFrame:
    """Parse each ``question`` into a search with a ``purpose``, or a rejection reason in ``doubt``.

    Relative periods such as "last month" are resolved against ``asked_on``, and the subject is
    parsed by ``subjects``. Amounts are debits by default; credits for salary, interest, income,
    "credits only" and "did I get"; and both combined for "money in as well".
    """
    text = F.col("text")
    sentence = F.col("sentence")
    subject = F.col("subject")
    normalized = F.regexp_replace(
        F.upper(null_to_empty(F.col("question"))), f"{SPACE}+", " "
    )
    clause_matches = {
        name: _extract_distinct_matches(text, rf"(?i)\b{pattern}{_CLAUSE_END_PATTERN}")
        for name, pattern in _CLAUSE_PATTERNS.items()
    }
    remaining_text = F.regexp_replace(
        text,
        rf"(?i),? ?\b(?:{'|'.join(_CLAUSE_PATTERNS.values())}){_CLAUSE_END_PATTERN}",
        "",
    )
    fields = _fields()
    other_criteria = _parse_other_criteria()
    parsed = (
        questions.select("question_id", "account_id", "question", "asked_on")
        .withColumn("text", F.regexp_replace(normalized, "^ |[ ?]+$", ""))
        .withColumns(
            {
                "is_blank": text == "",
                "recipients": _extract_distinct_matches(text, _RECIPIENT_PATTERN),
            }
        )
        .withColumn("text", F.regexp_replace(text, _RECIPIENT_PATTERN, ""))
        .withColumns(
            {**clause_matches, "sentence": F.btrim(remaining_text, F.lit(" ,"))}
        )
        .withColumn(
            "opening", F.lower(F.regexp_extract(sentence, _QUESTION_PATTERN, 1))
        )
        .withColumn("subject", F.regexp_extract(sentence, _QUESTION_PATTERN, 2))
        .withColumn("period", F.lower(F.regexp_extract(sentence, _QUESTION_PATTERN, 3)))
        .transform(periods.with_spans, F.col("period"), F.col("asked_on"))
        .withColumn(
            "purpose",
            F.coalesce(_lookup_phrase(_INTENT_BY_PREFIX, F.col("opening")), F.lit(SUM)),
        )
        .withColumn(
            "said",
            F.array_union(
                subjects.extract_field_filters(subject), _parse_clause_filters()
            ),
        )
        .withColumns(fields)
        .withColumns(other_criteria)
    )
    base_cols = ("question_id", "account_id", "question", "purpose", "spans")
    return parsed.select(
        *base_cols, *fields, *other_criteria, _rejection_reason().alias("doubt")
    )


def _extract_distinct_matches(text: Column, pattern: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 1))


def _lookup_phrase(mapping: dict[str, str], phrase: Column) -> Column:
    return collection_literal(mapping, "map<string,string>")[phrase]


def _parse_clause_filters() -> Column:
    """Return the clauses' field filters, in the format of ``subjects.extract_field_filters``."""
    values = {
        "payment_method": F.translate(F.get("methods", 0), " ", "_"),
        "amount_range": F.translate(F.get("sizes", 0), " ", "_"),
        "is_weekend": (F.get("days", 0) == "WEEKENDS").cast("string"),
        "is_recurring": F.when(F.array_contains("marks", "RECURRING ONLY"), "true"),
        "is_credit": F.when(F.array_contains("marks", "CREDITS ONLY"), "true"),
    }
    filters = F.array(
        *(record(field=field, value=value) for field, value in values.items())
    )
    return F.filter(filters, lambda field_filter: field_filter.value.isNotNull())


def _fields() -> dict[str, Column]:
    def get_filter_value(field: str) -> Column:
        return F.get(
            "said.value", F.array_position("said.field", field).cast("int") - 1
        )

    return {
        field: get_filter_value(field).cast(FIELD_TYPES[field])
        for field in subjects.SUBJECT_FIELDS
    }


def _parse_other_criteria() -> dict[str, Column]:
    def parse_strictest_bound(
        clause: str, select_bound: Callable[[Column], Column]
    ) -> Column:
        amounts = F.transform(
            clause, lambda raw_amount: F.replace(raw_amount, F.lit(",")).try_cast(TOTAL)
        )
        return F.when(F.forall(amounts, F.isnotnull), select_bound(amounts))

    flags = F.array_join("marks", ",")
    ranking = F.split(F.lower(F.get("rankings", 0)), " ")
    is_income = F.col("is_credit") | F.col("category").isin(*EARNED_CATEGORIES)
    measure_cases = (
        (flags.contains("MONEY IN"), "turnover"),
        (F.col("is_debit"), "debit"),
        (flags.contains("DID I") | is_income, "credit"),
    )
    return {
        "keyword": subjects.get_search_text(F.col("subject")),
        "recipient_name": F.get("recipients", 0),
        "measure_name": first_match(measure_cases, "debit"),
        "min_amount": parse_strictest_bound("minimums", F.array_max),
        "max_amount": parse_strictest_bound("maximums", F.array_min),
        "sort_order": F.get(ranking, 1),
        "row_limit": F.get(ranking, 0).try_cast("bigint"),
        "group_field": _lookup_phrase(_GROUP_FIELDS, F.get("groupings", 0)),
    }


def _rejection_reason() -> Column:
    subject = F.col("subject")
    is_ambiguous = F.isnotnull("keyword") & (
        (F.col("opening") == "")
        | (F.col("period") == "")
        | subjects.is_condition(subject)
    )
    recipient_has_period = (F.col("period") == "") & F.col("recipient_name").rlike(
        f"(?i) (?:{periods.PERIOD_PATTERN})$"
    )
    single_value_clauses = (
        "recipients",
        "methods",
        "days",
        "sizes",
        "rankings",
        "groupings",
    )
    has_repeated_clause = F.greatest(*map(F.size, single_value_clauses)) > 1
    has_conflicting_filters = F.size(F.array_distinct("said.field")) < F.size("said")
    has_invalid_amount = F.expr(
        "size(minimums) > 0 AND min_amount IS NULL OR size(maximums) > 0 AND max_amount IS NULL"
    )
    is_open_ended = F.exists(
        "spans", lambda span: span.first.isNull() | span.last.isNull()
    )
    rejection_cases = (
        (F.col("is_blank"), "There is no question to answer."),
        (is_ambiguous, F.format_string('I did not understand "%s".', F.lower(subject))),
        (recipient_has_period, "Please name the period before the recipient."),
        (
            has_repeated_clause | has_conflicting_filters,
            "Please give each kind of condition only once.",
        ),
        (F.isnotnull("period_doubt"), F.col("period_doubt")),
        (has_invalid_amount, "There is no such amount."),
        (
            (F.col("purpose") == MONTHLY_AVERAGE) & is_open_ended,
            "Please name the months to average.",
        ),
    )
    return first_match(rejection_cases)
