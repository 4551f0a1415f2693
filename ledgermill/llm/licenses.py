"""Licence detection with prioritised signature rules, using only built-in Spark functions.

The rules are in ``license_rules.txt``. Each is a regular expression over a text's words, and runs
only on texts that contain its keyword. Detections can overlap: "CC BY-NC 4.0" also matches "CC BY".
A detection contained in another of the same or a higher priority is therefore suppressed.
"""

from collections.abc import Sequence
from importlib import resources
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.text import collection_literal
from ledgermill.llm.text import sanitize_text
from ledgermill.relational import alias_columns

# Confidence score for each rule kind, highest priority first.
CONFIDENCE_BY_KIND = {
    "denial": 0.0,
    "text": 1.0,
    "link": 0.95,
    "name": 0.85,
    "family": 0.6,
    "hint": 0.3,
}
# Matches runs of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Patterns for one licence or exception in an SPDX expression, and for the prefix that can precede it.
_SPDX_OPERAND_PATTERN = (
    r"(?:licenseref(?: \S+){1,4}"
    r"|\S+(?: (?:\d+|only|or later|clause|clear|patent|by|nc|nd|sa|exception|syscall|note)){0,8})"
)
_CONTEXT_PATTERNS = {
    "@spdx": f"spdx license identifier(?: {_SPDX_OPERAND_PATTERN} (?:or|and|with)){{0,99}}"
}

_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_words", "copies"]


class LicenseRule(NamedTuple):
    """A licence signature. Matches of a ``base`` rule are counted and labelled even if suppressed.

    If set, ``after`` is a pattern without capturing groups that must immediately precede the match.
    """

    kind: str
    label: str
    keyword: str
    pattern: str
    base: bool = False
    after: str = ""


def load_default_rules() -> list[LicenseRule]:
    """Load the rules bundled with the library, in file order."""
    rules_text = (
        resources.files(__package__).joinpath("license_rules.txt").read_text("utf-8")
    )
    rules, kind = [], ""
    for line in rules_text.splitlines():
        if line.startswith("["):
            kind = line.strip("[]")
        elif line and not line.startswith("#"):
            label, keyword, pattern = line.split(maxsplit=2)
            rule = LicenseRule(
                kind, label.rstrip("*"), keyword, pattern, label.endswith("*")
            )
            first, _, rest = pattern.partition(" ")
            after = _CONTEXT_PATTERNS.get(first)
            rules.append(rule._replace(pattern=rest, after=after) if after else rule)
    return rules


def find_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Return one row per detection: ``doc_id, label, kind, first_word, end_word, suppressed``.

    Word positions are zero-based and ``end_word`` is exclusive. If two detections have the same
    span and priority, the earlier rule wins. Rows with the same id and text are deduplicated.
    """
    detections = _match_rules(docs, rules).where(F.col("first_word").isNotNull())
    return detections.select(
        "doc_id", "label", "kind", "first_word", "end_word", "suppressed"
    )


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Return one row per input row, with ``n_words`` and a summary of the detected licences.

    ``n_base`` counts base rule matches, ``first_word`` and ``last_word`` are their minimum and
    maximum start positions (null if there are none), and ``base_labels`` lists their labels.
    ``labels`` adds the labels of all other unsuppressed detections; both lists are sorted and
    comma-separated. ``score`` is the highest confidence among unsuppressed detections.

    A null or empty text has no words, no labels and a score of 0. A task holds all the words of a
    text in memory, regardless of its length. Empty input returns no rows.
    """
    is_base = F.col("base") & F.col("first_word").isNotNull()
    is_accepted = ~F.col("suppressed") & (F.col("confidence") > 0)

    def collect_labels(condition: Column) -> Column:
        return F.array_join(
            F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ","
        )

    agg_exprs = alias_columns(
        n_base=F.count_if(is_base),
        first_word=F.min(F.when(is_base, F.col("first_word"))),
        last_word=F.max(F.when(is_base, F.col("first_word"))),
        base_labels=collect_labels(is_base),
        labels=collect_labels(is_base | is_accepted),
        score=F.max(F.when(is_accepted, F.col("confidence")).otherwise(0.0)),
    )
    summary = _match_rules(docs, rules).groupBy(_DOCUMENT_COLUMNS).agg(*agg_exprs)
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return summary.withColumn("copies", copy_index).drop("text_hash", "copies")


def _match_rules(docs: DataFrame, rules: Sequence[LicenseRule] | None) -> DataFrame:
    """Return all matches of each evaluated rule, with null positions where nothing matched.

    Only these narrow rows are shuffled, never the text.
    """
    lowercase_text = F.translate(sanitize_text(), ascii_uppercase, ascii_lowercase)
    tokenized = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        # Keep a trailing plus sign on each word, because some rules match on it.
        F.regexp_extract_all(lowercase_text, F.lit(rf"{WORD_PATTERN}\+?"), 0).alias(
            "words"
        ),
    )
    rules = load_default_rules() if rules is None else rules
    keywords = collection_literal(
        sorted({rule.keyword + suffix for rule in rules for suffix in ("", "+")})
    )
    found_keywords = F.array_intersect("words", keywords)
    with_keywords = tokenized.withColumn(
        "keywords", F.transform(found_keywords, lambda word: F.btrim(word, F.lit("+")))
    )

    # Insert position markers, as in "<0>all<1>rights<2>reserved<3>", so each match includes its span.
    has_keyword = F.size("keywords") > 0
    marked_words = F.transform(
        "words", lambda word, i: F.concat(word, F.lit("<"), i + 1, F.lit(">"))
    )
    numbered_text = F.when(
        has_keyword, F.concat(F.lit("<0>"), F.array_join(marked_words, ""))
    )
    candidate_rules = F.filter(
        _build_rule_table(rules),
        lambda rule: F.array_contains("keywords", rule.keyword),
    )
    matches = (
        with_keywords.withColumns(
            {"n_words": F.size("words").cast("bigint"), "numbered": numbered_text}
        )
        .withColumn("rule", F.explode_outer(F.when(has_keyword, candidate_rules)))
        .withColumn(
            "match",
            F.explode_outer(F.regexp_extract_all("numbered", "rule.pattern", 1)),
        )
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            *(
                f"rule.{name}"
                for name in ("number", "kind", "label", "base", "confidence")
            ),
            F.substring_index("match", ">", 1).cast("bigint").alias("first_word"),
            F.substring_index("match", "<", -1).cast("bigint").alias("end_word"),
        )
    )
    deduplicated = matches.groupBy(matches.columns).agg(F.count("*").alias("copies"))
    return deduplicated.withColumn("suppressed", _is_covered_by_stronger_match())


def _is_covered_by_stronger_match() -> Column:
    """Flag detections contained in another of the same or a higher priority.

    The window sorts enclosing spans first, so a single pass is enough.
    """
    preceding_window = (
        Window.partitionBy(_DOCUMENT_COLUMNS)
        .orderBy("first_word", F.desc("end_word"), "number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    kinds = list(CONFIDENCE_BY_KIND)
    kind = F.col("kind")
    end = F.col("end_word")
    max_ends = [
        F.when(
            kind == kind_name,
            F.max(F.when(kind.isin(kinds[: rank + 1]), end)).over(preceding_window),
        )
        for rank, kind_name in enumerate(kinds)
    ]
    return F.coalesce(*max_ends, F.lit(0)) >= end


def _build_rule_table(rules: Sequence[LicenseRule]) -> Column:
    """Build an array literal of the rules, sorted by priority.

    Patterns are rewritten for text with position markers and allow overlapping matches.
    """
    kinds, table = list(CONFIDENCE_BY_KIND), []
    for number, rule in enumerate(
        sorted(rules, key=lambda rule: kinds.index(rule.kind))
    ):
        context = (
            rf"\d+>(?:{_rewrite_for_word_markers(rule.after)})\+?<"
            if rule.after
            else ""
        )
        pattern = rf"<(?={context}(\d+>(?:{_rewrite_for_word_markers(rule.pattern)})\+?<\d+)>)"
        derived = {
            "number": number,
            "pattern": pattern,
            "confidence": CONFIDENCE_BY_KIND[rule.kind],
        }
        table.append(rule._asdict() | derived)
    fields = (
        "kind: string, label: string, keyword: string, pattern: string, base: boolean"
    )
    return collection_literal(
        table, f"array<struct<{fields}, number: int, confidence: double>>"
    )


def _rewrite_for_word_markers(pattern: str) -> str:
    return pattern.replace(r"\S", "[^<>+]").replace(" ", r"(?:\+?<\d+>)")
