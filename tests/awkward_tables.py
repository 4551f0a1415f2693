"""Small input tables that cover edge cases.

All data is synthetic, including the names, addresses, passwords and corrupt files.
"""

import base64
import hashlib
import json
import random
import zlib
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from ledgermill.sources.tables import SCHEMAS
from tests.support import make_arrow_table

NOON = datetime(2025, 5, 1, 12, tzinfo=UTC)
FILE_TYPE = "#microsoft.graph.fileAttachment"
HEADER = ["Date", "Details", "Out", "In", "Balance"]

SETTINGS = {
    "FOOD_DELIVERY": "quickbite",
    "GROCERY": " Fresh Mart ,\tsüß,fresh mart,, ",
    "SHOPPING": "100%,a_b,(outlet,\\d",
    "TRANSPORT": "CITY CABS,\xa0quickbite\xa0",
    "RENT": None,
    "SALARY": "wages",
    "EMI_LIST": "emi",
    "SPECIAL_EMI": "homefin",
    "EDUCATION": ",".join(f"school {number}" for number in range(10, 50)),
    "PERSONAL_TYPE": "asha rao,kin",
    "RECURRING_PAYMENTS": "homefin,flat rent",
    "MY_BANKS": "north, south rural,east,west",
    "DATE_FORMAT": "%d/%m/%Y, %d-%m-%Y,%Y.%m.%d",
    "COLLECTION_NAME": "my/book",
    "ENV": " DEV\t",
    "COMBINED_FILE": "a,b",
}

LAYOUTS = {
    "NORTH": {
        "header": {
            "date": ["Date", "Txn Date", "DATE", None],
            "description": ["Details"],
            "debit": ["Out", "Dr."],
            "credit": ["In", "paid  in"],
            "balance": ["Balance"],
            "serial": ["No"],
        }
    },
    "SOUTH": {
        "header": {
            "date": ["Day 1"],
            "description": ["Text"],
            "debit": ["Out"],
            "credit": [],
        }
    },
    "EAST": {"date_formats": []},
}

DESCRIPTIONS = (
    "",
    " ",
    "/",
    "UPI/",
    "upi/p2m",
    "UPI/P2M/101/fresh mart/x/north bank",
    "UPI/P2M/102/ASHA RAO",
    "UPI/P2A/103/FRESH MART QUICKBITE",
    "REV/UPI/104",
    "UPI/P2MKIN/1/SHOP",
    "UPI/P2P/105/ravi",
    "UPI/P2M/106/\xa0d'vello basket\t//é bank",
    "UPI/P2M/107/24x7 süßwaren",
    "UPI/P2M/1/ /",
    "UPI/P2M/108/Café Zulmira",
    "UPI/P2M/109/CAFE\N{COMBINING ACUTE ACCENT} ZULMIRA",
    "UPI/P2M/110/Cafe Zulmira",
    "UPI/P2M/111/चाय घर",
    "UPI/P2M/112/kirvano  mart",
    "UPI/P2M/113/KIRVANO MART",
    "UPI/P2M/114/KIRVANO MAR",
    "UPI/P2M/115/KIRVANO M😀R",
    "UPI/P2M/116/CITY CABS",
    "NEFT/MB/105/ACME SALARY/SOUTH BANK",
    "IMPS/IB",
    "rtgs/ MB/7/a.b.c",
    "NEFT CHARGES",
    "ATM-CASH-AXIS/T01/106/X/ PUNE /more/and/more",
    "ATM-CASH-AXIS/T01/106/X",
    "ATM-CASH",
    "ATM-CASH/WEST BANK/DELHI",
    "ATM-//",
    "CHQ 000107 NORTH",
    "CHEQUE 108 NORTH",
    "NORTH CHQ",
    "CHQ\xa012 CHEQUE 9EAST",
    "CHQ 12 34 CHQ7WEST",
    "CASH DEPOSIT",
    "EMI 109",
    "PAID EMI 110",
    "NETBANKING 100% (OUTLET",
    "CREDITCARD A_B AXB",
    "SCHOOL 49 wages",
    'say "hi"\t\\d\n',
    "x" * 5000 + " homefin",
)
AMOUNTS = (
    "0",
    "0",
    "0",
    "0.01",
    "99.99",
    "100",
    "999.99",
    "1000",
    "10000",
    "-5",
    "-100",
    "33.33",
)
CATEGORIES = ("GROCERY", "GROCERY", "PERSONAL", "SALARY", "OTHER", "TRANSPORT")
DOCUMENTS = ("northbank_a", "NorthEast", "south ruralbank_b", "other_north")

DATE_CELLS = (
    "1-4-2025",
    "01/04/2025",
    "\xa031-12-2024\n",
    "29/02/2024",
    "29/02/2025",
    "31-06-2025",
    "1-4/2025",
    "1-4-25",
    "001-4-2025",
    "1-4-20255",
    "1-1-0000",
    "2025-04-01",
    "١-4-2025",
    "2025.4.30",
    "2025.4.31",
    "Total",
    "",
    None,
)
AMOUNT_CELLS = (
    "1,23,456.70",
    "",
    None,
    "-5",
    "+.5",
    "7.",
    "1.005",
    "-1.005",
    "1e3",
    "25E-3",
    " 8\n",
    ",1,",
    "9999999999999999.995",
    "1e16",
    "1e99999",
    " ",
    "-",
    ".",
    "nan",
    "inf",
    "5.00 Cr",
    "1_000",
    "5d",
    "1 000",
    "(5)",
    "١",
    "5 ,",
)
PERIOD_NAMES = (
    "north_Stmt April 2025_2025-05-02",
    "north_sept-25",
    "north_SEP - 20251",
    "north_x_2025-05-02",
    "north_01-04-2025",
    "north_x 01-04-2025",
    "north_Fri_02_May_2025",
    "north_summary 123",
    "north_mar 123",
    "north_april 30 2025",
    "north_ref 1999-12 + [2024-13] 2023-11",
    "may2025",
    "north_x 13-04-25",
    "north_x 12-123 11-2024",
    "north_é12-25",
    "north_1999-2025-06",
    "north_x 06-25 2024-01",
    "north_x 01-13-2025to31-01-2026 01-02-2025to28-02-2025",
    "north_99-03-2025to99-99-9999",
    "north_june\xa02024",
    "_",
    "",
)


def make_statement_file(pages: list, password: str | None = None) -> bytes:
    """Build a statement file. String pages are written verbatim to allow malformed content."""
    lines = (page if isinstance(page, str) else json.dumps(page) for page in pages)
    body = zlib.compress("\n".join(lines).encode())
    if password is None:
        return b"%PDF-STMT\nopen\n" + body
    secret = f"5a17{password}".encode()
    header = (
        f"%PDF-STMT\nlock 5a17 {hashlib.sha256(secret).hexdigest()[:16]}\n".encode()
    )
    return header + bytes(
        a ^ b for a, b in zip(body, hashlib.shake_256(secret).digest(len(body)))
    )


def make_valid_statement(*debits: str, password: str | None = None) -> bytes:
    """Build a valid single-page statement with one row per debit."""
    rows = [["2-4-2025", "POS FRESH MART", debit, "", "10"] for debit in debits]
    return make_statement_file([[[HEADER, *rows]]], password)


def make_ledger_entry(
    txn_id: int,
    day: str = "2025-04-01",
    debit: object = 0,
    credit: object = 0,
    **overrides,
):
    """Build a ledger entry. By default, entries share a statement and ``row_no`` is ``txn_id``."""
    row = {
        "txn_id": txn_id,
        "account_id": 1,
        "document_id": "northbank_a",
        "page_no": 1,
        "table_no": 1,
        "row_no": txn_id,
        "txn_date": date.fromisoformat(day),
        "description": "",
        "debit": debit,
        "credit": credit,
        "balance": 0,
        "category": "OTHER",
        "loaded_at": NOON,
    } | overrides
    return row | {name: Decimal(row[name]) for name in ("debit", "credit", "balance")}


def make_cell_rows(document_id: str, *pages: list, account_id: int = 1) -> list[tuple]:
    """Build the extracted rows for a statement with one table per page."""
    return [
        (account_id, document_id, page_no, 1, row_no, cells, NOON)
        for page_no, rows in enumerate(pages, start=1)
        for row_no, cells in enumerate(rows, start=1)
    ]


def make_all_tables() -> dict[str, list]:
    rng = random.Random(7)
    mime_messages, bodies = _make_mime_mail()
    layouts = [(key, json.dumps(layout)) for key, layout in LAYOUTS.items()]
    return {
        "app_settings": list(SETTINGS.items()),
        "bank_layouts": [*layouts, ("WEST", '{"header": {"date": ["Date"')],
        "mail_routes": [
            ("north", "flat", "Post@North.example", "Statement (100%)"),
            ("east", "flat", "post@north.example", ""),
            ("north", "mime", "post@north.example", None),
        ],
        "account_passwords": [(1, "old, sésame,sésame,sésame"), (2, None)],
        "ledger_entries": _make_ledger(rng),
        "raw_rows": _make_raw_rows(rng),
        "statement_files": _files(),
        "mail_flat": _make_flat_mail(),
        "mail_mime": mime_messages,
        "mail_bodies": bodies,
        "category_edits": _make_edits(rng),
        "search_requests": _make_requests(rng),
        "expense_questions": _make_questions(rng),
    }


def write(output_dir: Path, tables: dict[str, list]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _make_ledger(rng: random.Random) -> list[dict]:
    rows = []

    def add_entry(*args, **kwargs):
        rows.append(make_ledger_entry(len(rows) + 1, *args, **kwargs))

    for description in DESCRIPTIONS * 12:
        add_entry(
            str(date(2024, 11, 1) + timedelta(rng.choice((151, rng.randrange(330))))),
            rng.choice(AMOUNTS),
            rng.choice(AMOUNTS),
            account_id=rng.choice((1, 1, 1, 2, 3, rng.randrange(4, 20))),
            document_id=rng.choice(DOCUMENTS),
            page_no=rng.choice((1, 2, 300, 70_000)),
            row_no=rng.choice((rng.randrange(1, 30), 5_000 + rng.randrange(5))),
            description=description,
            balance=rng.choice(AMOUNTS),
            category=rng.choice(CATEGORIES),
            loaded_at=datetime(2025, rng.choice((1, 7)), 1, tzinfo=UTC)
            - timedelta(microseconds=rng.randrange(2)),
        )
    for shop_no in range(14):
        for day in ("2025-03-05", "2025-04-05"):
            add_entry(
                day,
                rng.choice((7, 8)),
                account_id=2,
                description=f"UPI/P2M/1/SHOP {shop_no}",
            )
    for month in range(1, 6):
        add_entry(
            f"2025-0{month}-03",
            500 + month,
            account_id=30,
            description=f"FLAT RENT {month} ",
        )
    # A chain of transfers, then pairs that are too late, ambiguous, or lack a valid reference.
    transfers = [(40 + n, 41 + n, f"{n + 1:012d}", "2025-04-02") for n in range(9)]
    transfers += [(60, 61, "9" * 12, "2025-04-04"), (62, 63, "0" * 12, "2025-04-01")]
    transfers += [(64, 65, "8" * 12, "2025-04-01")] * 2 + [
        (66, 66, "7" * 12, "2025-04-03")
    ]
    for payer, payee, reference, credit_date in transfers:
        add_entry(
            "2025-03-31", 25, account_id=payer, description=f"IMPS/MB/{reference}"
        )
        add_entry(
            credit_date,
            0,
            25,
            account_id=payee,
            description=f"IMPS/MB/{reference}/x",
            category="SALARY",
        )
    # Accounts with only PERSONAL rows, totals that net to zero, and growth rates on a rounding tie.
    add_entry("2025-02-01", 10, 10, account_id=70, category="PERSONAL")
    add_entry("2025-02-01", 10, account_id=71)
    add_entry("2025-03-01", -10, account_id=71)
    for month, debit in enumerate(
        ("200", "200.01", "200", "200.03", "-200", "-200.05"), start=1
    ):
        add_entry(f"2025-0{month}-01", debit, account_id=72)
    return rows


def _make_statement_pages() -> list[list]:
    preamble = [
        ["Your statement"],
        ["1-4-2025", "early", "1", "", "1"],
        None,
        [],
        [None, " \xa0"],
    ]
    header = [
        "No",
        "Date",
        "Txn(cid:9)Date:",
        "DETAILS\n",
        "Out",
        "Paid - In",
        "Balance (₹)",
        "?",
    ]
    descriptions = (*DESCRIPTIONS, " a\nb ", None)
    body = [["1", "x", day, "text", "1", "", "1"] for day in DATE_CELLS]
    body += [["1", "x", "1-4-2025", "text", amount, "", "1"] for amount in AMOUNT_CELLS]
    body += [["1", "x", "2-5-2025", text, "150", "", "1"] for text in descriptions]
    last_page = [HEADER, ["1", "x", "1-4-2025"], ["1", "x", "1-4-2025", "short", "1"]]
    return [[*preamble, header], body, last_page]


def _make_raw_rows(rng: random.Random) -> list[tuple]:
    data_row = ["1-4-2025", "POS", "1", "2", "3"]
    rows = make_cell_rows("northbank_a", *_make_statement_pages())
    rows += (
        make_cell_rows(
            "northbank_new",
            [[*HEADER, "Memo", "memo!"], data_row, data_row, data_row[:2]],
        )
        * 2
    )
    rows += make_cell_rows("northbank_a", [data_row], account_id=2)
    rows += make_cell_rows(
        "south ruralbank_b", [["Day 1", "Text", "Out", "Memo"], data_row]
    )
    for document_id in ("NorthEast", "westbank", "other_north", ""):
        rows += make_cell_rows(document_id, [HEADER, data_row, [""]])
    rng.shuffle(rows)
    return rows


def _files() -> list[tuple]:
    pages = [
        [[cells for cells in page if cells is not None]]
        for page in _make_statement_pages()
    ]
    malformed_pages = [
        "{",
        "",
        "[[1]]",
        '[[["a", 1]]]',
        '[[["\\ud800"]]]',
        "[]",
        "[[]]",
    ]
    valid_file = make_valid_statement("5", "5")
    files = [
        (
            1,
            "unlocked",
            "northbank.v2.pdf",
            make_statement_file([pages[0], *malformed_pages, *pages[1:]]),
        ),
        (1, "unlocked", "northbank_statement_april_2025.pdf", valid_file),
        (1, "unlocked", "north_cut.pdf", valid_file[:-6]),
        (
            1,
            "unlocked",
            "north_latin.pdf",
            b"%PDF-STMT\nopen\n" + zlib.compress(b"\xff"),
        ),
        (1, "unlocked", "north_locked.pdf", make_valid_statement("5", password="old")),
        (1, "unlocked", "north_empty.pdf", b""),
        (1, "unlocked", "north.PDF", valid_file),
        (1, "unlocked", "north.pdf.gz", valid_file),
        (-2, "unlocked", "north: 100% + [é] *?#.pdf", valid_file),
        *(
            (2, "unlocked", name, valid_file)
            for name in ("_a.pdf", ".pdf", "..", "a/b.pdf", "a\\b.pdf")
        ),
        *(
            (3, "unlocked", name, valid_file)
            for name in ("é" * 126 + ".pdf", "n" * 251 + ".pdf")
        ),
        (1, "locked", "north_third.pdf", make_valid_statement("5", password="sésame")),
        (
            1,
            "locked",
            "north_lost.pdf",
            make_valid_statement("5", password="forgotten"),
        ),
        (1, "locked", "north_page.pdf", b"<html>"),
        (1, "locked", "north_head.pdf", b"%PDF-STMT\nopen"),
        (1, "locked", "north_gap.pdf", b"%PDF-STMT\nlock a  b\n"),
        (1, "locked", "east_known_2025-05-02.pdf", valid_file),
        (1, "locked", "north_may 2025.pdf.tmp", valid_file),
        *(
            (
                account_id,
                "locked",
                "north_may 25.pdf",
                make_valid_statement("5", password=""),
            )
            for account_id in (2, 3)
        ),
        *((1, "locked", f"{name}.pdf", valid_file) for name in PERIOD_NAMES),
    ]
    return [(file_id, *file, NOON) for file_id, file in enumerate(files, start=1)]


def _make_flat_mail() -> list[tuple]:
    def make_attachment(content: bytes) -> tuple:
        return FILE_TYPE, base64.encodebytes(content).decode().replace("\n", "\r\n")

    sender = "POST@north.example"
    timestamp = "2025-05-02T08:00:00Z"
    locked = make_attachment(make_valid_statement("7", "8", password="old"))
    malformed = [
        (FILE_TYPE, text) for text in (None, "QQ", "Q===", "QQ==QQ==", "QU J", "-_-_")
    ]
    messages = [
        (
            1,
            sender,
            "STATEMENT (100%): A/c\\1 May 2025",
            timestamp,
            [locked, make_attachment(b"logo")],
        ),
        (
            1,
            sender,
            "STATEMENT (100%): A/c\\1 May 2025",
            timestamp,
            [make_attachment(make_valid_statement("9"))],
        ),
        (
            1,
            sender,
            "statement (100%) may 25",
            "2025-06-01",
            [None, ("link", "QQ=="), locked],
        ),
        (1, sender, "statement (1000)", timestamp, [*malformed, make_attachment(b"")]),
        (
            1,
            sender,
            "statement (100%) logo",
            timestamp,
            [make_attachment(b"logo"), locked],
        ),
        (2, sender, "statement (100%)", timestamp, [locked]),
        (1, sender, "known", timestamp, [locked]),
        (2, sender, None, None, [locked]),
        (1, sender, "nothing", timestamp, []),
        (1, sender, "nothing", timestamp, None),
        (1, f" {sender}", "padded", timestamp, [locked]),
        (1, None, "nobody", timestamp, [locked]),
    ]
    rows = [
        (seq, account_id, f"f{seq}", *rest)
        for seq, (account_id, *rest) in enumerate(messages, start=1)
    ]
    return rows + rows[:3]


def _make_mime_mail() -> tuple[list[tuple], list[tuple]]:
    def make_part(attachment_id: str, *parts: dict) -> dict:
        return {"body": {"attachmentId": attachment_id}, "parts": list(parts) or None}

    def make_payload(subject: str, *parts: dict) -> str:
        header_pairs = [("subject", "no"), ("Subject", subject), ("Subject", "no")]
        header_pairs += [("Date", "Fri, 2 May 2025 08:00")]
        headers = [{"name": name, "value": value} for name, value in header_pairs]
        return json.dumps({"headers": headers, **make_part("a", *parts)})

    nested_part = make_part("a")
    for _ in range(150):
        nested_part = make_part("", nested_part)
    subtree = make_part("", make_part("missing", make_part("a")), make_part("bad"))
    payloads = [
        make_payload("tree", subtree, make_part("empty"), make_part("b")),
        make_payload("tree", make_part("b")),
        make_payload("deep: 04/25", nested_part),
        make_payload("only the root"),
        json.dumps({"parts": [make_part("a")]}),
        make_payload("cut", make_part("a"))[:-3],
        "[]",
        None,
    ]
    sender = "post@north.example"
    messages = [
        (seq, 1, f"m{seq}", sender, payload) for seq, payload in enumerate(payloads)
    ]
    contents = {
        "a": base64.urlsafe_b64encode(
            make_valid_statement("11", password=" sésame")
        ).decode(),
        "b": "-_-_\n",
        "bad": "+/+/",
        "empty": "",
    }
    bodies = [
        (1, f"m{seq}", *body) for seq, body in product(range(6), contents.items())
    ]
    return messages + messages[:2], bodies + bodies[:3] + [(2, "m0", "missing", "QQ==")]


def _make_edits(rng: random.Random) -> list[tuple]:
    labels = ("RENT", " grocery\xa0", "Other", "FUEL", "", None)
    edits = [
        (
            edit_id,
            rng.choice((1, 2, rng.randrange(1, 60), 999_999)),
            rng.choice(labels),
            NOON + timedelta(hours=rng.randrange(3)),
        )
        for edit_id in range(120)
    ]
    return edits + edits[::7]


def _make_requests(rng: random.Random) -> list[tuple]:
    start_dates = (
        None,
        None,
        "2025-02-31",
        "2025-04-01",
        "2025-00-00",
        "2026-01-01",
        "May",
        "",
    )
    end_dates = (None, None, "2025-06-31", "2025-04-01", "2025-13-45", "2025-04-30\n")
    min_amounts = (None, None, Decimal(100), Decimal(-5), Decimal("999.99"))
    categories = (None, None, "grocery", "OTHER", " other")
    requests = []
    for request_id in range(200):
        criteria = tuple(
            map(rng.choice, (start_dates, end_dates, categories, min_amounts))
        )
        requests.append(
            (
                request_id,
                rng.choice((1, 2, 3, 999)),
                rng.choice(
                    (None, "total for grocery in April 2025", "List anything ever")
                ),
                rng.choice(("find", "find", "aggregate", "aggregate", "FIND", None)),
                rng.choice((criteria, criteria, criteria, None)),
                rng.choice((None, "category", "month_year", "day_of_week", "shop")),
                rng.choice((None, "debit", "turnover", "credit")),
            )
        )
    return requests


def _make_questions(rng: random.Random) -> list[tuple]:
    prefixes = (
        "List",
        "List all",
        "pull  up",
        " Show me",
        "Total",
        "What did I spend on",
    )
    subjects = (
        "anything",
        "amount spent",
        "groceries",
        "salary payments",
        "süßwaren",
        "100%",
    )
    periods = (
        "ever",
        "ever",
        "lately",
        "last month",
        "in 2025",
        "in June",
        "in December last year",
        "from November to April 2025",
        "in April 2025 and April 2025",
        "on April 1 and 5 2025",
        "on 31 April 2025",
        "up to 1 April 2025",
        "in the six months to April 2025",
        "since the end of March 2025",
        "back through April 2025",
        "in the last months",
    )
    clauses = (
        (
            "paid by UPI",
            "paid by bank transfer",
            "paid by other",
            "paid to café zulmira",
        ),
        (
            "on weekends",
            "on weekdays",
            "very large amounts",
            "large amounts",
            "small amounts",
        ),
        (
            "recurring only",
            "credits only",
            "from ₹100 up",
            "money in as well",
            "by shop",
        ),
        (
            "the 3 largest",
            "the 40 smallest",
            "the 1 latest",
            "the 2 earliest",
            "the 0 largest",
        ),
    )
    questions = [None, " ", "hello", "thanks, that helps"]
    for _ in range(300):
        phrases = [" ".join(map(rng.choice, (prefixes, subjects, periods)))]
        phrases += map(rng.choice, rng.sample(clauses, rng.randrange(4)))
        questions.append(
            rng.choice((str, str.upper))(", ".join(phrases)) + rng.choice(("", "? "))
        )
    timestamps = (NOON, NOON, None, datetime(2025, 5, 31, 23, 59, tzinfo=UTC))
    return [
        (question_id, rng.choice((1, 1, 2, 999)), rng.choice(timestamps), text)
        for question_id, text in enumerate(questions)
    ]
