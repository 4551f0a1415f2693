"""Test column expressions against hand-computed values and the standard library."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgermill.functions import classify, dates, file_names, money, text
from ledgermill.functions.keywords import find_keyword_indices, has_keyword
from ledgermill.operators.enrich import enrich
from ledgermill.rules import Settings
from tests.awkward_tables import make_ledger_entry
from tests.support import make_df, collect_rows


@pytest.fixture
def check(spark):
    """Return a helper asserting that a string column expression maps inputs to expected values."""

    def assert_outputs(expression, expected):
        input_df = make_df(spark, "given string", [(value,) for value in expected])
        assert (
            dict(input_df.select("given", expression(F.col("given"))).collect())
            == expected
        )

    return assert_outputs


def generate_random_strings(alphabet, count=300):
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(count)]


def test_strip_removes_unicode_whitespace(check):
    check(
        text.strip,
        {value: value.strip() for value in generate_random_strings("a😀 \t\n\xa0\x85")},
    )


def test_title_case_starts_a_word_after_any_uncased_character(check):
    alphabet = "ABÉЖİ7 '.घ\t\N{COMBINING ACUTE ACCENT}"
    check(
        text.title_case,
        {value: value.title() for value in generate_random_strings(alphabet)},
    )


def test_decode_base64_requires_padding_and_matching_alphabet(check):
    check(
        text.decode_base64,
        {"QU\r\nJD": b"ABC", "": b"", "QQ": None, "-_-_": None, None: None},
    )
    check(
        lambda col: text.decode_base64(col, True),
        {"-_-_": b"\xfb\xff\xbf", "+/+/": None},
    )


def test_parse_amount(check):
    valid = {
        "1,23,456.70": "123456.70",
        "": "0",
        None: "0",
        "-1.005": "-1.01",
        "1e3": "1000",
        "9999999999999999.99": "9999999999999999.99",
        "0e999": "0",
        "1e-9999": "0",
        "1e-999999999999": "0",
    }
    check(money.parse_amount, {cell: Decimal(value) for cell, value in valid.items()})
    check(
        money.parse_amount,
        dict.fromkeys((" ", "-", "nan", "5.00 Cr", "1e16", "1e999999999999")),
    )


def test_half_even_division_is_exact(spark):
    rng = random.Random(2)
    cents = [
        (rng.randrange(-9999, 9999), rng.choice((20000, -4000, 7))) for _ in range(300)
    ]
    cents += [(10**14 + 1, 2 * 10**18), (3 * 10**14 - 1, 2 * 10**18), (10**27, 1)]
    pairs = [
        (Decimal(dividend).scaleb(-2), Decimal(divisor).scaleb(-2))
        for dividend, divisor in cents
    ]
    df = make_df(spark, "a decimal(28,2), b decimal(28,2)", pairs)
    for a, b, actual in df.select("*", money.divide_half_even(df.a, df.b, 4)).collect():
        assert Fraction(actual) == round(Fraction(a) / Fraction(b), 4)


def test_parse_date_with_custom_formats(check):
    check(
        lambda col: dates.parse_date(col, ["%Y-%m-%d", "%d %b '%y", "%B %d, %Y"]),
        {
            "2025-4-1": date(2025, 4, 1),
            "01 APR '25": date(2025, 4, 1),
            "1 Apr '99": date(1999, 4, 1),
            "September 9, 2024": date(2024, 9, 9),
            "1 Abc '25": None,
            "1/4/2025": None,
        },
    )
    check(
        lambda col: dates.parse_date(col, ["%d%m%Y", "%a %F %R", "%Y/%j"]),
        {
            "01042025": date(2025, 4, 1),
            "Tue 2025-04-01 23:59": date(2025, 4, 1),
            "Tue 2025-04-01 24:00": None,
            "2024/060": date(2024, 2, 29),
        },
    )
    with pytest.raises(ValueError, match="%Q"):
        dates.parse_date(F.lit(""), ["%d %Q"])


@pytest.mark.parametrize(
    "date_format, days",
    [
        (
            "%d/%m/%C%y",
            {"01/04/2025": "2025-04-01", "1/4/1999": "1999-04-01", "1/4/0000": None},
        ),
        ("%y %C %j", {"70 20 060": "2070-03-01", "70 20 366": None}),
        ("%Od/%Om/%EY", {"29/02/2024": "2024-02-29", "29/02/2025": None}),
        ("%Ex", {"04/01/68": "2068-04-01", "04/01/69": "1969-04-01"}),
        ("%+4Y-%02m-%Oe %Z", {"2025-04-1 IST": "2025-04-01"}),
        # 2025 began on a Wednesday, so its week 1 began on Sunday the 5th or Monday the 6th.
        (
            "%Y %U %w",
            {"2025 0 3": "2025-01-01", "2025 01 0": "2025-01-05", "2025 00 2": None},
        ),
        ("%Y %W %a", {"2025 00 sun": "2025-01-05", "2025 52 Wednesday": "2025-12-31"}),
        (
            "%C%y/%OW/%u",
            {"2025/13/2": "2025-04-01", "2025/52/4": None, "2025/54/1": None},
        ),
        ("%Y week %W", {"2025 week 1": "2025-01-06"}),
        (
            "%G-W%V-%u",
            {
                "2025-W01-1": "2024-12-30",
                "2020-W53-7": "2021-01-03",
                "2025-W53-1": None,
            },
        ),
        ("%F, week %U", {"2025-04-01, week 40": "2025-04-01"}),
        ("%s", {"1743551999": "2025-04-01"}),
    ],
)
def test_parse_date_supports_century_week_and_modified_directives(
    check, date_format, days
):
    expected = {value: day and date.fromisoformat(day) for value, day in days.items()}
    check(
        lambda col: dates.parse_date(col, [date_format]),
        expected | {"x": None, None: None},
    )


@pytest.mark.parametrize("at_start", [False, True])
def test_find_keyword_indices_includes_overlapping_matches(check, at_start):
    keywords = dict(
        enumerate(
            filter(None, (word[:3] for word in generate_random_strings("ab.\\😀 ", 40)))
        )
    )
    matches = str.startswith if at_start else str.__contains__
    check(
        lambda col: F.sort_array(
            F.array_distinct(find_keyword_indices(col, keywords, at_start))
        ),
        {
            value: [
                index for index, keyword in keywords.items() if matches(value, keyword)
            ]
            for value in generate_random_strings("ab.\\😀 \n")
        },
    )


@pytest.mark.parametrize("count", [0, 3, 200])
@pytest.mark.parametrize("at_start", [False, True])
def test_has_keyword_handles_lists_of_any_length(check, at_start, count):
    keywords = [
        word[:5] for word in generate_random_strings("ab.\\😀 ", count) if len(word) > 2
    ]
    matches = str.startswith if at_start else str.__contains__
    check(
        lambda col: has_keyword(col, keywords, at_start),
        {
            value: any(matches(value, keyword) for keyword in keywords)
            for value in generate_random_strings("ab.\\😀 ")
        },
    )


def test_extract_bank_name_prefers_last_configured_match_in_prefix(check):
    settings = Settings({"MY_BANKS": ("NORTH", "EAST")})
    check(
        lambda col: classify.bank_name(col, settings),
        {
            "eastnorth_x": "EAST BANK",
            "north": "NORTH BANK",
            "other_north": "UnknownBank",
        },
    )


def test_standardizes_file_names(check):
    periods = {
        "n_Stmt April 2025_2025-05-02.pdf": "april_2025",
        "n_sept-25.pdf": "september_2025",
        "n_Stmt_2025-05-02.pdf": "may_2025",
        "n_01-04-2025.pdf": "april_2025",
        "n_x 01-04-2025.pdf": "january_2004",
    }
    expected = {
        name: f"nbank_statement_{period}.pdf" for name, period in periods.items()
    }
    check(
        file_names.standard_name, expected | {"n_02_May_2025.pdf": "n_02_May_2025.pdf"}
    )


def test_enrich_derives_payment_method_category_and_counterparty(spark, rules):
    expected = {
        "UPI/P2M/101/fresh mart/x/north bank": (
            "UPI",
            "GROCERY",
            ["upi", "UPI", "MERCHANT", "101", "Fresh Mart", "North Bank"],
        ),
        "UPI/P2M/1/ASHA RAO": (
            "UPI",
            "PERSONAL",
            ["upi", "UPI", "PERSONAL", "1", "Asha Rao", ""],
        ),
        "REV/UPI/104": ("UPI", "OTHER", ["upi", "REV", "", "104", "", ""]),
        "NEFT/MB/5/A SALARY/B": (
            "BANK_TRANSFER",
            "SALARY",
            ["transfer", "NEFT", "5", "A Salary", "B", "Mobile Banking"],
        ),
        "ATM-CASH-AXIS/T1/6/X/PUNE": (
            "ATM",
            "OTHER",
            ["atm", "ATM", "", "T1", "6", "PUNE"],
        ),
        "ATM-CASH/WEST/DELHI": (
            "ATM",
            "OTHER",
            ["atm", "ATM", "WEST", "", "", "DELHI"],
        ),
        "ATM-CASH": ("ATM", "OTHER", []),
        "CHQ 000107 NORTH": (
            "CHEQUE",
            "OTHER",
            ["cheque", "CHEQUE", "000107", "North"],
        ),
        "CHEQUE 108 NORTH": ("CHEQUE", "OTHER", ["cheque", "CHEQUE", "North"]),
        "CASH DEPOSIT FRESH MART QUICKBITE": ("CARD_PAYMENT", "FOOD_DELIVERY", []),
        "EMI 109": ("OTHER", "LOAN_PAYMENT", []),
        "PAID EMI 110": ("OTHER", "OTHER", []),
    }
    ledger_df = make_df(
        spark,
        "ledger_entries",
        [make_ledger_entry(1, description=description) for description in expected],
    )
    for row in collect_rows(enrich(ledger_df, rules.settings)):
        details = [
            value for value in (row["counterparty"] or {}).values() if value is not None
        ]
        actual = (row["payment_method"], row["transaction_category"], details)
        assert actual == expected[row["description"]]
