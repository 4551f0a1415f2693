"""Statement date parsing and the calendar labels that reports group by."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.text import collection_literal, is_full_match

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SECONDS_PER_DAY = 86_400

# Matches a lowercase month name: the full name, "sept", or the three-letter abbreviation.
MONTH_PATTERN = "|".join((*MONTH_NAMES, "sept", *(name[:3] for name in MONTH_NAMES)))

# Default statement date formats.
STANDARD_DATE_FORMATS = ("%d/%m/%Y", "%d-%m-%Y")

_WEEK_PATTERN = "(5[0-3]|[0-4]?[0-9])"
_DAY_NAME_PATTERN = "|".join((*DAY_NAMES, *(name[:3] for name in DAY_NAMES)))

# Regex for each strptime directive that contributes to the date, with one capture group each.
_DIRECTIVE_PATTERNS = {
    "%d": "(3[01]|[12][0-9]|0?[1-9])",
    "%j": "([0-9]{1,3})",
    "%m": "(1[0-2]|0?[1-9])",
    "%b": f"(?=([A-Za-z]{{3}}))(?i:{MONTH_PATTERN})",
    "%y": "([0-9]{2})",
    "%Y": "(?!0000)([0-9]{4})",
    "%C": "([0-9]{1,2})",
    "%g": "([0-9]{2})",
    "%G": "([0-9]{4})",
    "%U": _WEEK_PATTERN,
    "%W": _WEEK_PATTERN,
    "%V": _WEEK_PATTERN,
    "%a": f"(?=([A-Za-z]{{3}}))(?i:{_DAY_NAME_PATTERN})",
    "%w": "([0-6])",
    "%u": "([1-7])",
    "%s": "([0-9]{1,11})",
}
# Directives that Spark's date parser supports, mapped to its pattern symbols.
_SPARK_FORMAT_SYMBOLS = {"%d": "d", "%j": "D", "%m": "M", "%b": "MMM", "%Y": "yyyy"}
# Week-number directives: week 1 starts on the first given weekday after the given day of December.
_WEEK_STARTS = {"%U": ("Sunday", 31), "%W": ("Monday", 31), "%V": ("Monday", 28)}
# Directives that must match but do not affect the date.
_IGNORED_DIRECTIVES = {
    "%H": "2[0-3]|[01]?[0-9]",
    "%I": "1[0-2]|0?[1-9]",
    "%M": "[0-5]?[0-9]",
    "%S": "60|[0-5]?[0-9]",
    "%p": "(?i:am|pm)",
    "%z": "Z|[+-][0-9]{2}:?[0-9]{2}",
    "%Z": "[A-Za-z]+",
    "%%": "%",
    " ": r"\s*",
}
# Directives that expand to other directives.
_DIRECTIVE_ALIASES = {
    "%e": "%d",
    "%B": "%b",
    "%h": "%b",
    "%A": "%a",
    "%n": " ",
    "%t": " ",
    "%D": "%m/%d/%y",
    "%x": "%m/%d/%y",
    "%F": "%Y-%m-%d",
    "%R": "%H:%M",
    "%T": "%H:%M:%S",
    "%X": "%H:%M:%S",
    "%r": "%I:%M:%S %p",
    "%c": "%a %b %d %H:%M:%S %Y",
}
# Flags, widths and the E and O modifiers have no effect in the POSIX locale.
_DIRECTIVE_RE = re.compile("%[0+]?[0-9]*[EO]?(.)")
_TWO_DIGIT_YEAR_CUTOFF = 2068
_DEFAULT_YEAR = 1970


def parse_date(text: Column, formats: Sequence[str] = STANDARD_DATE_FORMATS) -> Column:
    """Parse a date using the first matching strptime format; return null if none matches.

    A week number is used only when there is no day of month or day of year. Without a weekday, it
    resolves to the first day of the week. Non-POSIX directives raise ``ValueError``.
    """
    return F.coalesce(
        *(_parse_with_format(text, date_format) for date_format in formats)
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than the month label."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Return the year and month, e.g. ``2025-04``."""
    return F.concat_ws(
        "-", year_label(date_col), F.lpad(F.month(date_col).cast("string"), 2, "0")
    )


def year_label(date_col: Column | str) -> Column:
    """Return the four-digit year, e.g. ``2025``."""
    return F.lpad(F.year(date_col).cast("string"), 4, "0")


def quarter_label(date_col: Column | str) -> Column:
    """Return the quarter, ``Q1`` to ``Q4``, without the year."""
    return F.concat(F.lit("Q"), F.quarter(date_col).cast("string"))


def day_name(date_col: Column | str) -> Column:
    """Return the weekday name, ``Monday`` to ``Sunday``."""
    return F.get(collection_literal(DAY_NAMES), F.weekday(date_col))


def is_weekend(date_col: Column | str) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return F.weekday(date_col) >= DAY_NAMES.index("Saturday")


def month_number(name: Column) -> Column:
    """Return the month number (1-12) for a name matching ``MONTH_PATTERN``."""
    abbreviations = collection_literal([month[:3] for month in MONTH_NAMES])
    return F.array_position(abbreviations, F.substring(name, 1, 3)).cast("int")


def month_name(number: Column) -> Column:
    """Return the lowercase name for a month number (1-12), or null if out of range."""
    return F.get(collection_literal(MONTH_NAMES), number - 1)


def _parse_with_format(text: Column, date_format: str) -> Column:
    """Match the text against the full format, then build the date from the captured parts."""
    pattern, groups = _format_to_regex(date_format)
    anchored_pattern = rf"\A{pattern}\z"
    is_match = is_full_match(text, pattern)
    if "%Y" in groups and groups.keys() <= _SPARK_FORMAT_SYMBOLS.keys():
        # Fast path for common formats: extract all parts with one additional regex match.
        normalized = F.regexp_replace(
            text, anchored_pattern, " ".join(f"${index}" for index in groups.values())
        )
        return F.try_to_date(
            F.when(is_match, normalized),
            " ".join(map(_SPARK_FORMAT_SYMBOLS.get, groups)),
        )
    parts = {
        directive: F.regexp_extract(text, anchored_pattern, index)
        for directive, index in groups.items()
    }
    return F.when(is_match, _build_date(parts))


def _format_to_regex(date_format: str) -> tuple[str, dict[str, int]]:
    """Return a regex for the format and the capture group index of each directive."""
    normalized = _DIRECTIVE_RE.sub(r"%\1", date_format)
    expanded = re.sub(
        "%.", lambda match: _DIRECTIVE_ALIASES.get(match[0], match[0]), normalized
    )
    pattern, directives = "", []
    for token in re.findall(r"%.?|[^%]", expanded):
        if token in _DIRECTIVE_PATTERNS:
            pattern += _DIRECTIVE_PATTERNS[token]
            directives.append(token)
        elif token in _IGNORED_DIRECTIVES:
            pattern += f"(?:{_IGNORED_DIRECTIVES[token]})"
        elif token.startswith("%"):
            raise ValueError(
                f"Unsupported directive {token!r} in date format {date_format!r}"
            )
        else:
            pattern += re.escape(token)
    return pattern, {
        directive: index for index, directive in enumerate(directives, start=1)
    }


def _build_date(parts: Mapping[str, Column]) -> Column:
    if "%s" in parts:
        return F.date_from_unix_date(
            (parts["%s"].try_cast("bigint") / SECONDS_PER_DAY).cast("int")
        )
    year = F.nullifzero(_resolve_year(parts))
    week_directives = [directive for directive in _WEEK_STARTS if directive in parts]
    if week_directives and not parts.keys() & {"%d", "%j"}:
        return _resolve_week_date(year, week_directives[0], parts)
    month_day_directives = [
        directive for directive in ("%m", "%b", "%d", "%j") if directive in parts
    ]
    date_str = F.concat_ws(
        " ", F.format_string("%04d", year), *map(parts.get, month_day_directives)
    )
    return F.try_to_date(
        date_str,
        " ".join(map(_SPARK_FORMAT_SYMBOLS.get, ["%Y", *month_day_directives])),
    )


def _resolve_year(parts: Mapping[str, Column]) -> Column:
    int_parts = {directive: part.try_cast("int") for directive, part in parts.items()}
    if (full_year := int_parts.get("%Y", int_parts.get("%G"))) is not None:
        return full_year
    short_year = int_parts.get("%y", int_parts.get("%g"))
    if "%C" in int_parts:
        return int_parts["%C"] * 100 + (0 if short_year is None else short_year)
    if short_year is None:
        return F.lit(_DEFAULT_YEAR)
    return _TWO_DIGIT_YEAR_CUTOFF - F.pmod(
        _TWO_DIGIT_YEAR_CUTOFF - short_year, F.lit(100)
    )


def _resolve_week_date(
    year: Column, directive: str, parts: Mapping[str, Column]
) -> Column:
    """Resolve a week date; null if it falls outside the year, as is common in weeks 0 and 53."""
    (first_weekday, december_day), week = _WEEK_STARTS[directive], parts[
        directive
    ].try_cast("int")
    first_weekday_num = DAY_NAMES.index(first_weekday) + 1
    if "%a" in parts:
        weekday = F.array_position(
            collection_literal([name[:3] for name in DAY_NAMES]), F.initcap(parts["%a"])
        )
    else:
        weekday = parts.get("%w", parts.get("%u", F.lit(first_weekday_num)))
    first_week_start = F.next_day(
        F.make_date(year - 1, F.lit(12), F.lit(december_day)), first_weekday
    )
    date_col = F.date_add(
        first_week_start,
        7 * (week - 1) + F.pmod(weekday.try_cast("int") - first_weekday_num, 7),
    )
    return F.when(
        (
            F.weekofyear(date_col) == week
            if directive == "%V"
            else F.year(date_col) == year
        ),
        date_col,
    )
