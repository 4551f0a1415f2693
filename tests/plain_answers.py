"""Reference implementation that computes the expected rows for each free-text question."""

import calendar
import re
from collections import defaultdict
from collections.abc import Iterator
from datetime import date, timedelta

from ledgermill.queries.catalog import build_sql
from ledgermill.rules import CATEGORIES
from tests.support import Rows, run_sql, read_table_rows

MONTHS = [name.upper() for name in calendar.month_name]
LIST_PREFIXES = ("LIST ALL", "LIST", "PULL UP", "SHOW ME")
TOTAL_PREFIXES = (
    "HOW MUCH WENT ON",
    "HOW MUCH",
    "ADD UP",
    "TOTAL FOR",
    "TOTAL",
    "WHAT DID I SPEND ON",
    "WHAT IS THE TOTAL SPENDING ON",
)
QUESTION_PATTERN = re.compile(
    f"({'|'.join(LIST_PREFIXES + TOTAL_PREFIXES)}) (.+?)(?: PAYMENTS| SPEND| SPENDINGS)?( DID I GET)? "
    "(EVER|LATELY|LAST MONTH|(?:IN|DURING|FROM|ON|UP TO|SINCE|BACK) .+)"
)


def iter_expected_results(
    data_dir: str, questions: Rows
) -> Iterator[tuple[dict, bool, Rows | None]]:
    """Yield ``(question, is_list_query, ordered_rows)``; rows are ``None`` if parsing fails."""
    enriched_by_id = {
        row["txn_id"]: row
        for row in run_sql(build_sql("enrich_transactions"), data_dir)
    }
    by_account = defaultdict(list)
    for row in read_table_rows(data_dir, "ledger_entries"):
        by_account[row["account_id"]].append(enriched_by_id[row["txn_id"]] | row)
    for question in questions:
        rows, asked_at = by_account[question["account_id"]], question.get("asked_at")
        last_txn_date = max((row["txn_date"] for row in rows), default=date.today())
        text = " ".join((question["question"] or "").upper().split()).rstrip("? ")
        main_clause, *clauses = (part.strip() for part in text.split(","))
        try:
            prefix, subject, received, period = QUESTION_PATTERN.fullmatch(
                main_clause
            ).groups()
            date_ranges = _resolve_date_ranges(
                period, asked_at.date() if asked_at else last_txn_date
            )
        except (AttributeError, ValueError):
            yield question, False, None
            continue
        rows = [
            row
            for row in rows
            if any(start <= row["txn_date"] <= end for start, end in date_ranges)
        ]
        yield question, prefix in LIST_PREFIXES, _filter_rows(
            rows, subject, bool(received), clauses
        )


def group_rows(question: dict, rows: Rows) -> dict[str, Rows]:
    """Group rows by the field in the question's BY clause, or under "all" if it has none."""
    fields = {"MONTH": "month_year", "DAY": "day_of_week", "SHOP": "recipient_name"}
    by_clause = re.search(r",\s*BY\s+(\w+)", question["question"].upper())
    groups = defaultdict(list)
    for row in rows:
        groups[
            (row[fields.get(by_clause[1], "category")] or "") if by_clause else "all"
        ].append(row)
    return groups


def _month_bounds(year: int, month: int) -> tuple[date, date]:
    year = year + (month - 1) // 12
    month = (month - 1) % 12 + 1
    return date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])


def _resolve_date_ranges(period: str, today: date) -> list[tuple[date, date]]:
    tokens = [MONTHS.index(word) if word in MONTHS else word for word in period.split()]
    match [int(token) if str(token).isdigit() else token for token in tokens]:
        case ["EVER"]:
            return [(date.min, date.max)]
        case ["LATELY"]:
            return [(today - timedelta(29), today)]
        case ["LAST", "MONTH"]:
            return [_month_bounds(today.year, today.month - 1)]
        case ["IN", year] if year > 12:
            return [(date(year, 1, 1), date(year, 12, 31))]
        case ["IN", month]:
            return [_month_bounds(today.year - (month > today.month), month)]
        case ["IN" | "DURING", month, year]:
            return [_month_bounds(year, month)]
        case ["IN", month, "LAST", "YEAR"]:
            return [_month_bounds(today.year - 1, month)]
        case ["FROM", first, "TO", last, year]:
            return [
                (
                    _month_bounds(year - (first > last), first)[0],
                    _month_bounds(year, last)[1],
                )
            ]
        case ["IN", month, year, "AND", other_month, other_year]:
            return [_month_bounds(year, month), _month_bounds(other_year, other_month)]
        case ["ON", day, month, year]:
            return [(date(year, month, day),) * 2]
        case ["ON", month, day, "AND", other_day, year]:
            return [
                (date(year, month, day_of_month),) * 2
                for day_of_month in (day, other_day)
            ]
        case ["UP", "TO", day, month, year]:
            return [(date.min, date(year, month, day))]
        case ["IN", "THE", "SIX", "MONTHS", "TO", month, year]:
            return [(_month_bounds(year, month - 5)[0], _month_bounds(year, month)[1])]
        case ["SINCE", "THE", "END", "OF", month, year]:
            return [(_month_bounds(year, month + 1)[0], date.max)]
        case ["BACK", "THROUGH", month, year]:
            return [(_month_bounds(year, month)[0], date.max)]
    raise ValueError(period)


def _filter_rows(rows: Rows, subject: str, received: bool, clauses: list[str]) -> Rows:
    category = subject.replace("GROCERIES", "GROCERY").replace(" ", "_")
    if category in CATEGORIES:
        rows = [row for row in rows if row["category"] == category]
    elif subject not in ("ANYTHING", "TRANSACTIONS", "AMOUNT SPENT"):
        rows = [row for row in rows if subject in row["description"].upper()]
    amount_columns = ["debit"]
    if (
        received
        or "CREDITS ONLY" in clauses
        or category in ("SALARY", "INTEREST_INCOME")
    ):
        amount_columns = ["credit"]
    if "MONEY IN AS WELL" in clauses:
        amount_columns = ["debit", "credit"]
    rows = [
        row | {"amount": sum(row[column] for column in amount_columns)} for row in rows
    ]

    rows = [
        row for row in rows if all(_matches_clause(row, clause) for clause in clauses)
    ]
    top_n_clause = next(
        (clause for clause in clauses if clause.startswith("THE ")), None
    )
    _, limit, order = (top_n_clause or f"THE {len(rows)} EARLIEST").split()
    sort_field = "amount" if order in ("LARGEST", "SMALLEST") else "txn_date"
    rows.sort(key=lambda row: row["txn_id"])
    rows.sort(key=lambda row: row[sort_field], reverse=order in ("LARGEST", "LATEST"))
    return rows[: int(limit)]


def _matches_clause(row: dict, clause: str) -> bool:
    match clause.split():
        case ["PAID", "BY", *method]:
            return row["payment_method"] == "_".join(method)
        case ["PAID", "TO", *name]:
            return (row["recipient_name"] or "").upper() == " ".join(name)
        case ["ON", day_type]:
            return row["is_weekend"] == (day_type == "WEEKENDS")
        case [*size, "AMOUNTS"]:
            return row["amount_range"] == "_".join(size)
        case [kind, "ONLY"]:
            return row["is_recurring" if kind == "RECURRING" else "is_credit"]
        case ["FROM", minimum, "UP"]:
            return row["amount"] >= int(minimum[1:])
    return True
