"""Periods as people say them, such as "from January to March 2024", read as spans of days.

The patterns are in lower case. A span is a record of its ``first`` and ``last`` day; null is open.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions import dates
from ledgermill.functions.text import extract, first_match, collection_literal
from ledgermill.relational import record

RECENT_DAYS = 30

_NUMBER_WORDS = (
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
    "eleven",
    "twelve",
)
_COUNT_PATTERN = f"(?:{'|'.join(_NUMBER_WORDS)}|[1-9][0-9]{{0,2}})"
_DAY_PATTERN = r"\b[0-9]{1,2}(?:st|nd|rd|th)?\b"
_MONTH_PATTERN = rf"\b(?:{dates.MONTH_PATTERN})\b"
_YEAR_PATTERN = "(?:(?!0000)[0-9]{4}|(?:last|this) year)"
# Matches a date at day, month or year granularity.
_DATE_MENTION_PATTERN = f"(?:(?:{_DAY_PATTERN} {_MONTH_PATTERN}|{_MONTH_PATTERN}(?: {_DAY_PATTERN})?)(?:,? {_YEAR_PATTERN})?|{_YEAR_PATTERN})"
_DAY_RANGE_PATTERN = f"(?:{_MONTH_PATTERN} {_DAY_PATTERN} (?:and|to) {_DAY_PATTERN}|{_DAY_PATTERN} (?:and|to) {_DAY_PATTERN} {_MONTH_PATTERN})"

PERIOD_PATTERN = "|".join(
    (
        "ever|lately|recently",
        "(?:(?:in|during|for) )?(?:last|this) month",
        f"(?:(?:in|during|for|over) )?(?:the )?(?:last|past) (?:{_COUNT_PATTERN} )?months",
        f"(?:(?:in|during|for|over) )?the {_COUNT_PATTERN} months to {_DATE_MENTION_PATTERN}",
        f"(?:since the end of|since|back through|after|before|up to|until) {_DATE_MENTION_PATTERN}",
        f"(?:(?:in|during|for|of|on|from|between) )?(?:{_DAY_RANGE_PATTERN}(?:,? {_YEAR_PATTERN})?"
        f"|{_DATE_MENTION_PATTERN}(?: (?:to|until) {_DATE_MENTION_PATTERN}|(?: and {_DATE_MENTION_PATTERN})*+))",
    )
)


def with_spans(rows: DataFrame, period: Column, today: Column) -> DataFrame:
    """Add the parsed date ranges as ``spans`` and any validation error as ``period_doubt``.

    ``period`` must match ``PERIOD_PATTERN`` or be empty. "And" separates date ranges, except after
    "between". ``today`` is the reference date for relative periods such as "last month".
    """
    phrase = F.col("_said")
    month_first_pattern = f"({_MONTH_PATTERN})( {_DAY_PATTERN} (?:and|to))( {_DAY_PATTERN})(?! {_MONTH_PATTERN})"
    month_last_pattern = f"(?<!{_MONTH_PATTERN} )({_DAY_PATTERN})( (?:and|to) {_DAY_PATTERN})( {_MONTH_PATTERN})"
    expanded = F.regexp_replace(period, month_first_pattern, "$1$2 $1$3")
    mentions = F.regexp_extract_all(phrase, F.lit(_DATE_MENTION_PATTERN), 0)
    is_reversed = F.exists("spans", lambda span: span.first > span.last)
    error_cases = (
        (phrase.rlike("(last|past) months"), "Please say how many months."),
        (F.exists("_named.first", F.isnull), "There is no such day."),
        (is_reversed, "The period ends before it begins."),
    )
    return (
        rows.withColumn(
            "_said", F.regexp_replace(expanded, month_last_pattern, "$1$3$2$3")
        )
        .withColumn(
            "_mentions",
            F.transform(mentions, lambda mention: _parse_date_parts(mention, today)),
        )
        .withColumn(
            "_named",
            F.transform("_mentions", lambda parts: _resolve_date_range(parts, today)),
        )
        .withColumn("spans", _resolve_date_ranges(today))
        .withColumn("period_doubt", first_match(error_cases))
        .drop("_said", "_mentions", "_named")
    )


def _parse_date_parts(mention: Column, today: Column) -> Column:
    years_back = F.when(mention.endswith("year"), mention.contains("last").cast("int"))
    return record(
        year=F.coalesce(
            extract(mention, "[0-9]{4}", 0).cast("int"), F.year(today) - years_back
        ),
        month=dates.month_number(extract(mention, _MONTH_PATTERN, 0)),
        day=extract(mention, r"\b([0-9]{1,2})(?![0-9])").cast("int"),
    )


def _resolve_date_range(parts: Column, today: Column) -> Column:
    """Resolve one date mention to a date range, with null bounds if the date is invalid.

    A missing year is inferred from the other end of the phrase so that the range is chronological.
    If the phrase has no year, it ends at the latest matching month or day that has already started.
    """
    start = F.get("_mentions", 0)
    end = F.try_element_at("_mentions", F.lit(-1))
    year_rollover = F.when(_is_range() & (start.month > end.month), 1).otherwise(0)
    end_month_day = end.month * 100 + F.coalesce(end.day, F.lit(1))
    is_future = (end_month_day > F.month(today) * 100 + F.day(today)).cast("int")
    end_year = F.coalesce(
        end.year, start.year + year_rollover, F.year(today) - is_future
    )
    year = F.coalesce(
        parts.year, F.when(parts == end, end_year), end_year - year_rollover
    )

    first = F.concat_ws("-", F.lpad(year, 4, "0"), parts.month, parts.day).try_cast(
        "date"
    )
    last = F.last_day(
        F.add_months(first, F.when(parts.month.isNull(), 11).otherwise(0))
    )
    return record(first=first, last=F.when(parts.day.isNull(), last).otherwise(first))


def _is_range() -> Column:
    return F.col("_said").rlike("^between | (to|until) ") & (F.size("_mentions") > 1)


def _resolve_date_ranges(today: Column) -> Column:
    phrase = F.col("_said")
    mention_ranges = F.col("_named")
    first = F.get(mention_ranges, 0).first
    last = F.try_element_at(mention_ranges, F.lit(-1)).last
    count = extract(phrase, f"({_COUNT_PATTERN}) months")
    this_month = dates.month_start(today)
    months = F.coalesce(
        count.try_cast("int"),
        F.array_position(collection_literal(_NUMBER_WORDS), count),
    )

    def get_trailing_range(end_date: Column) -> tuple[Column, Column]:
        return F.add_months(F.date_add(end_date, 1), -months.cast("int")), end_date

    bounds_by_pattern = {
        "^(ever)?$": (None, None),
        "^(lately|recently)": (F.date_sub(today, RECENT_DAYS - 1), today),
        "last month$": (F.add_months(this_month, -1), F.date_sub(this_month, 1)),
        "this month$": (this_month, today),
        "^((in|during|for) )?this year": (first, today),
        "months$": get_trailing_range(today),
        "months to": get_trailing_range(last),
        "^(since the end of|after)": (F.date_add(last, 1), None),
        "^(since|back through|from(?!.* (to|until|and) ))": (first, None),
        "^(up to|until)": (None, last),
        "^before": (None, F.date_sub(first, 1)),
    }
    cases = [
        (phrase.rlike(pattern), bounds) for pattern, bounds in bounds_by_pattern.items()
    ]
    spans = (
        (condition, F.array(record(first=start, last=end)))
        for condition, (start, end) in [*cases, (_is_range(), (first, last))]
    )
    return first_match(spans, F.array_distinct(mention_ranges))
