"""Keyword classifiers. They expect uppercase text and ignore word boundaries when matching."""

from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.keywords import find_keyword_indices, has_keyword
from ledgermill.functions.text import contains_any, first_match, collection_literal
from ledgermill.rules import OTHER, PAYMENT_METHODS, UNKNOWN_BANK, Settings


def payment_method(text: Column) -> Column:
    """Return the first payment method with a keyword in the text."""
    cases = (
        (contains_any(text, keywords), method) for method, keywords in PAYMENT_METHODS
    )
    return first_match(cases, OTHER)


def find_matching_rules(text: Column, settings: Settings) -> Column:
    """Return the indices of all rules in ``settings.category_rules`` that match the text."""
    substrings, prefixes = {}, {}
    for index, rule in enumerate(settings.category_rules):
        (prefixes if rule.is_prefix else substrings)[index] = rule.keyword
    return F.concat(
        find_keyword_indices(text, substrings),
        find_keyword_indices(text, prefixes, at_start=True),
    )


def get_rule_category(rule_index: Column, settings: Settings) -> Column:
    """Return the category of the rule at ``rule_index``."""
    return F.get(
        collection_literal([rule.category for rule in settings.category_rules]),
        rule_index,
    )


def category(text: Column, settings: Settings) -> Column:
    """Return the first matching category, by rule order rather than position in the text."""
    rule_groups = groupby(settings.category_rules, attrgetter("category", "is_prefix"))
    cases = (
        (has_keyword(text, [rule.keyword for rule in rules], is_prefix), label)
        for (label, is_prefix), rules in rule_groups
    )
    return first_match(cases, OTHER)


def is_recurring(text: Column, settings: Settings) -> Column:
    """Check whether the text contains a recurring-payment keyword; dates are not considered."""
    return has_keyword(text, settings.recurring_keywords)


def bank_name(document_id: Column | str, settings: Settings) -> Column:
    """Return the last configured bank found before the first underscore of a statement id."""
    prefix = F.upper(F.substring_index(document_id, "_", 1))
    last_index = F.array_max(
        find_keyword_indices(prefix, dict(enumerate(settings.banks)))
    )
    bank_names = collection_literal([f"{bank} BANK" for bank in settings.banks])
    return F.coalesce(F.get(bank_names, last_index), F.lit(UNKNOWN_BANK))


def get_layout_key(bank: Column) -> Column:
    """Return a bank's layout lookup key: the first word of its name, in uppercase."""
    return F.upper(F.substring_index(bank, " ", 1))
