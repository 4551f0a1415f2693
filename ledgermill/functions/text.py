"""Unicode-aware text cleaning and keyword matching."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"
_CASED_CHAR_PATTERN = r"[\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}]"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes plain spaces."""
    return F.regexp_extract(text, f"(?s){NON_SPACE}(?:.*{NON_SPACE})?", 0)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def title_case(text: Column) -> Column:
    """Capitalize each run of cased letters: ``D'VELLO 24X7`` becomes ``D'Vello 24X7``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted before each run.
    """
    spaced = F.regexp_replace(text, f"{_CASED_CHAR_PATTERN}+", " $0")
    title_cased = F.regexp_replace(F.initcap(spaced), f" (?={_CASED_CHAR_PATTERN})", "")
    return F.when(is_full_match(text, "[A-Z ]*+"), F.initcap(text)).otherwise(
        title_cased
    )


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string; ``$`` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Check whether the text contains any of a few literal substrings.

    Use ``keywords`` for configured keyword lists.
    """
    return reduce(or_, map(text.contains, substrings))


def starts_with_any(text: Column, prefixes: Sequence[str]) -> Column:
    """Check whether the text starts with any of a few literal prefixes."""
    return reduce(or_, map(text.startswith, prefixes))


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` pairs."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def collection_literal(value: object, data_type: str = "array<string>") -> Column:
    """Build one literal from a list or dict, avoiding the per-element JVM calls of ``lit``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def extract(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or return null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def decode_base64(encoded: Column, url_safe: bool = False) -> Column:
    """Decode padded, optionally line-wrapped base64, returning null for invalid input.

    The input is validated first because ``unbase64`` silently skips invalid characters.
    """
    unwrapped = F.replace(F.replace(encoded, F.lit("\n")), F.lit("\r"))
    alphabet = "A-Za-z0-9_-" if url_safe else "A-Za-z0-9+/"
    is_valid = (F.octet_length(unwrapped) % 4 == 0) & is_full_match(
        unwrapped, f"[{alphabet}]*+={{0,2}}"
    )
    if url_safe:
        unwrapped = F.replace(
            F.replace(unwrapped, F.lit("-"), F.lit("+")), F.lit("_"), F.lit("/")
        )
    return F.when(is_valid, F.unbase64(unwrapped))
