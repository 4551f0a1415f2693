"""Ledger domain constants and plain Python models of the user's configuration."""

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from ledgermill.functions.dates import STANDARD_DATE_FORMATS

OTHER = "OTHER"
PERSONAL = "PERSONAL"
UNKNOWN_BANK = "UnknownBank"
DEFAULT_LEDGER_NAME = "transactions"

# Payment methods in priority order, each with the keywords that identify it.
PAYMENT_METHODS = (
    ("UPI", ("UPI",)),
    ("CARD_PAYMENT", ("POS",)),
    ("ATM", ("ATM",)),
    ("BANK_TRANSFER", ("NEFT", "IMPS", "RTGS")),
    ("CHEQUE", ("CHEQUE", "CHQ")),
    ("ONLINE_BANKING", ("NETBANKING", "IB FUND")),
    ("CREDIT_CARD", ("CREDITCARD",)),
)

# Spending categories in priority order, each with the setting that lists its keywords.
CATEGORY_SETTINGS = (
    ("FOOD_DELIVERY", "FOOD_DELIVERY"),
    ("GROCERY", "GROCERY"),
    ("SHOPPING", "SHOPPING"),
    ("TRANSPORT", "TRANSPORT"),
    ("HEALTHCARE", "HEALTHCARE"),
    ("RESTAURANTS", "RESTAURANTS"),
    ("FRUITS_VEGETABLES", "FRUITS_VEGETABLES_FISH"),
    ("INTEREST_INCOME", "INTEREST_INCOME"),
    ("RENT", "RENT"),
    ("SALARY", "SALARY"),
    ("RECHARGE", "CARRIER_LIST"),
    ("LOAN_PAYMENT", "EMI_LIST"),
    ("LOAN_PAYMENT", "SPECIAL_EMI"),
    ("CREDIT_CARD_PAYMENT", "CREDIT_CARD_PAYMENT"),
    ("SUBSCRIPTION_SERVICES", "SUBSCRIPTION_SERVICES"),
    ("UTILITY_BILLS", "UTILITY_BILLS"),
    ("FOODS_DRINKS", "FOODS_DRINKS"),
    ("ENTERTAINMENT", "ENTERTAINMENT"),
    ("EDUCATION", "EDUCATION"),
    (PERSONAL, "PERSONAL_TYPE"),
)
# Non-configurable keyword lists, and settings whose keywords match only as a description prefix.
FIXED_KEYWORDS = {"SALARY": ("SALARY",)}
PREFIX_SETTINGS = ("EMI_LIST",)

CATEGORIES = (*dict.fromkeys(category for category, _ in CATEGORY_SETTINGS), OTHER)
# Income categories.
EARNED_CATEGORIES = ("SALARY", "INTEREST_INCOME")

# All settings that the library reads.
SETTING_NAMES = (
    *(name for _, name in CATEGORY_SETTINGS),
    "MY_BANKS",
    "RECURRING_PAYMENTS",
    "DATE_FORMAT",
    "COLLECTION_NAME",
    "ENV",
)

# Required columns in a statement header.
HEADER_FIELDS = ("date", "description", "debit", "credit", "balance")


class CategoryRule(NamedTuple):
    """A rule that maps a keyword to a category."""

    setting_name: str
    keyword: str
    category: str
    is_prefix: bool


@dataclass(frozen=True)
class Settings:
    """Normalized keyword lists by setting name, and the name of the target ledger for ingestion."""

    lists: Mapping[str, Sequence[str]] = field(default_factory=dict)
    ledger_name: str = DEFAULT_LEDGER_NAME

    def keywords(self, setting_name: str) -> Sequence[str]:
        """Return a setting's entries in configured order, or an empty tuple if it is missing."""
        return self.lists.get(setting_name, ())

    @property
    def banks(self) -> Sequence[str]:
        """Bank names that can appear in statement IDs."""
        return self.keywords("MY_BANKS")

    @property
    def personal_keywords(self) -> Sequence[str]:
        """Keywords that mark a counterparty as a person."""
        return self.keywords("PERSONAL_TYPE")

    @property
    def recurring_keywords(self) -> Sequence[str]:
        """Keywords that mark a payment as recurring."""
        return self.keywords("RECURRING_PAYMENTS")

    @property
    def date_formats(self) -> Sequence[str]:
        """The configured strptime formats, falling back to the standard formats."""
        return self.keywords("DATE_FORMAT") or STANDARD_DATE_FORMATS

    @property
    def category_rules(self) -> list[CategoryRule]:
        """One rule per distinct keyword of each category setting, in priority order."""
        return [
            CategoryRule(name, keyword, category, name in PREFIX_SETTINGS)
            for category, name in CATEGORY_SETTINGS
            for keyword in dict.fromkeys(
                FIXED_KEYWORDS.get(name) or self.keywords(name)
            )
        ]


@dataclass(frozen=True)
class IngestRules:
    """Configuration for parsing statements.

    ``layouts`` maps a bank's layout key to its fields, and each field to lowercase header aliases.
    ``keep_broken_atm`` accepts ATM withdrawals with missing fields, leaving the counterparty unset.
    """

    settings: Settings
    layouts: Mapping[str, Mapping[str, Sequence[str]]]
    keep_broken_atm: bool = False

    @property
    def digest(self) -> str:
        """SHA-256 hash of the rules that determine which statement rows are accepted."""
        sorted_layouts = {
            bank: {name: sorted(aliases) for name, aliases in layout.items()}
            for bank, layout in self.layouts.items()
        }
        payload = [
            self.settings.banks,
            self.settings.date_formats,
            sorted_layouts,
            self.keep_broken_atm,
        ]
        return hashlib.sha256(json.dumps(payload, sort_keys=True).encode()).hexdigest()
