"""Row-by-row reference implementations for queries whose results cannot be expressed in SQL.

Each public function is named after the query that it checks and takes the data folder.
"""

import base64
import calendar
import hashlib
import json
import re
import zlib
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pyarrow as pa

from ledgermill.keys import LINE_KEY
from ledgermill.queries.catalog import build_sql
from ledgermill.sources.tables import SCHEMAS
from tests import plain_answers
from tests.support import (
    Rows,
    make_arrow_table,
    select_columns,
    run_sql,
    read_table_rows,
)

MONTHS = [name.lower() for name in calendar.month_name[1:]]
CONTENT_COLUMNS = ("size_bytes", "content_sha256")
ANSWER_METRIC_COLUMNS = (
    "transaction_count",
    "total_amount",
    "group_value",
    "group_count",
    "group_amount",
)
ZERO = Decimal("0.00")
MESSAGE_COLUMNS = ("provider", "message_seq", "bank", "account_id")


def route_statement_mail(folder: str) -> Rows:
    return select_columns(_route_messages(folder), *MESSAGE_COLUMNS, "subject")


def attachment_names(folder: str) -> Rows:
    return select_columns(_route_messages(folder), *MESSAGE_COLUMNS, "file_name")


def explode_flat_attachments(folder: str) -> Rows:
    files = [
        message | file
        for message in _parse_flat_messages(folder)
        for file in message["files"]
    ]
    return select_columns(
        files, "message_seq", "attachment_no", "account_id", *CONTENT_COLUMNS, "is_pdf"
    )


def explode_mime_attachments(folder: str) -> Rows:
    files = [
        message | file
        for message in _parse_mime_messages(folder)
        for file in message["files"]
    ]
    part_columns = ("attachment_no", "attachment_id", "depth")
    return select_columns(
        files, "message_seq", "account_id", *part_columns, *CONTENT_COLUMNS, "is_pdf"
    )


def download_statement_attachments(folder: str) -> Rows:
    landed = _land_attachments(folder, taken=_list_file_names(folder, "locked"))
    return select_columns(
        landed, "account_id", "file_name", "bank", "message_seq", *CONTENT_COLUMNS
    )


def stream_new_attachments(folder: str) -> Rows:
    landed = download_statement_attachments(folder)
    return select_columns(
        landed, "account_id", "file_name", "message_seq", *CONTENT_COLUMNS
    )


def scan_statement_files(folder: str) -> Rows:
    files = [
        file | _summarize_content(file["file_bytes"])
        for file in _list_statements(folder, "unlocked")
        if "/" not in file["file_name"] and len(file["file_name"].encode()) <= 255
    ]
    return select_columns(
        files, "account_id", "file_name", "document_id", *CONTENT_COLUMNS
    )


def statement_periods(folder: str) -> Rows:
    files = [
        file | _standardize_file_name(file, _parse_period_loose)
        for file in _list_statements(folder, "locked")
    ]
    return select_columns(files, "file_id", "file_name", "new_name", "renamed")


def statement_periods_from_range(folder: str) -> Rows:
    files = [
        file | _standardize_file_name(file, _parse_period_strict)
        for file in _list_statements(folder, "locked")
    ]
    return select_columns(files, "file_id", "file_name", "new_name", "renamed")


def unlock_statements(folder: str) -> Rows:
    files = _unlock_files(folder, _list_statements(folder, "locked"))
    name_counts = Counter(_list_file_names(folder, "unlocked"))
    name_counts.update((file["account_id"], file.get("new_name")) for file in files)
    for file in files:
        if "new_name" in file:
            file["name_clash"] = name_counts[file["account_id"], file["new_name"]] > 1
    output_columns = ("new_name", "renamed", "body_sha256", "name_clash")
    return select_columns(
        files,
        "file_id",
        "account_id",
        "file_name",
        "status",
        "password_no",
        *output_columns,
    )


def extract_statement_rows(folder: str) -> Rows:
    return [
        row
        for file in _list_statements(folder, "unlocked")
        for row in _extract_cell_rows(file)
    ]


def ingest_statements(folder: str) -> Rows:
    return _ingest_cell_rows(folder, read_table_rows(folder, "raw_rows"))


def ingest_statement_files(folder: str) -> Rows:
    return _ingest_cell_rows(folder, extract_statement_rows(folder))


def ingest_stats(folder: str) -> Rows:
    status_counts = Counter(
        (*_get_statement_key(row), row["status"])
        for row in extract_statement_rows(folder)
    )
    line_counts = Counter(map(_get_statement_key, ingest_statement_files(folder)))
    stats_by_account = defaultdict(Counter)
    for key in map(_get_statement_key, _list_statements(folder, "unlocked")):
        failed = status_counts[*key, "bad_file"]
        stats_by_account[key[0]].update(
            total_files=1,
            processed_files=1 - failed,
            failed_files=failed,
            failed_pages=status_counts[*key, "bad_page"],
            empty_files=int(not failed and not line_counts[key]),
            total_transactions=line_counts[key],
        )
    return [
        {"account_id": account_id, **counts}
        for account_id, counts in stats_by_account.items()
    ]


def stream_statement_ingest(folder: str) -> Rows:
    groups = _totals(
        ingest_statement_files(folder), "account_id", "document_id", "bank_name"
    )
    return [
        {
            **totals,
            "first_date": min(line["txn_date"] for line in lines),
            "last_date": max(line["txn_date"] for line in lines),
            "uncategorized_count": sum(
                line["transaction_category"] == "OTHER" for line in lines
            ),
        }
        for totals, lines in groups
    ]


def mail_to_ledger(folder: str) -> Rows:
    rows = [
        row
        for index, file in enumerate(
            _unlock_files(folder, _land_attachments(folder, taken=set()))
        )
        if "new_name" in file
        for row in _extract_cell_rows(
            file | {"document_id": f"{file['new_name'][:-4]}_{index}"}
        )
    ]
    keys = ("account_id", "bank_name", "month_year", "transaction_category")
    return [
        totals | {"statement_count": len({line["document_id"] for line in lines})}
        for totals, lines in _totals(_ingest_cell_rows(folder, rows), *keys)
    ]


def statement_folders_to_ledger(folder: str) -> Rows:
    def tag_valid_files(files: Rows, origin: str) -> Rows:
        return [
            file | {"origin": origin, "source_name": file["file_name"]}
            for file in files
            if "/" not in file["file_name"] and len(file["file_name"].encode()) <= 255
        ]

    mail_files = tag_valid_files(
        _land_attachments(folder, taken=_list_file_names(folder, "locked")), "mail"
    )
    unlock_results = _unlock_files(
        folder,
        mail_files + tag_valid_files(_list_statements(folder, "locked"), "locked"),
    )
    files = [file for file in unlock_results if "new_name" in file]
    files += [
        file | {"new_name": file["file_name"]}
        for file in tag_valid_files(_list_statements(folder, "unlocked"), "unlocked")
    ]
    for index, file in enumerate(files):
        file |= _summarize_content(file["file_bytes"]) | {
            "document_id": f"{file['new_name'][:-4]}_{index}"
        }
    lines = _ingest_cell_rows(
        folder, [row for file in files for row in _extract_cell_rows(file)]
    )
    totals_by_document = {
        totals["document_id"]: totals for totals, _ in _totals(lines, "document_id")
    }
    zero_totals = {"transaction_count": 0, "debit_sum": ZERO, "credit_sum": ZERO}
    file_totals = [
        file | totals_by_document.get(file["document_id"], zero_totals)
        for file in files
    ]
    return select_columns(
        file_totals,
        "account_id",
        "origin",
        "source_name",
        "new_name",
        CONTENT_COLUMNS[1],
        *zero_totals,
    )


def run_ranked_searches(folder: str) -> Rows:
    columns = ("txn_id", "account_id", "txn_date", "description", "category", "amount")
    questions = read_table_rows(folder, "expense_questions")
    return [
        {"question_id": question["question_id"], "rank_no": rank_no, **row}
        for question, is_list, rows in plain_answers.iter_expected_results(
            folder, questions
        )
        if is_list and rows
        for rank_no, row in enumerate(
            select_columns(rows, *columns, "payment_method", "recipient_name"), 1
        )
    ]


def answer_expense_questions(folder: str) -> Rows:
    return _compute_answers(folder, "search_requests", "request_id")


def answer_timed_questions(folder: str) -> Rows:
    return _compute_answers(folder, "expense_questions", "question_id")


def category_trends_all_accounts(folder: str) -> Rows:
    entries = [
        row | {"account_id": 0} for row in read_table_rows(folder, "ledger_entries")
    ]
    trends = run_sql_on_entries("category_trends", folder, entries)
    return select_columns(trends, *(name for name in trends[0] if name != "account_id"))


def merchant_alias_groups(folder: str) -> Rows:
    counts, spent = Counter(), Counter()
    for txn in run_sql(build_sql("merchant_transactions"), folder):
        counts[txn["merchant_name"]] += 1
        spent[txn["merchant_name"]] += txn["debit"]
    pairs = combinations([name for name in counts if len(name) >= 8], 2)
    groups = find_connected_components(
        counts, [pair for pair in pairs if _is_one_edit_apart(*pair)]
    )
    return [
        {
            "merchant_name": name,
            "transaction_count": counts[name],
            "canonical_name": min(group, key=lambda member: (-counts[member], member)),
            "group_size": len(group),
            "group_spent": sum(spent[member] for member in group),
        }
        for name, group in groups.items()
    ]


def run_sql_on_entries(query: str, folder: str, entries: Rows) -> Rows:
    """Run a query's SQL with the given rows as the `ledger_entries` table."""
    ledger = make_arrow_table(SCHEMAS["ledger_entries"], entries)
    return run_sql(build_sql(query), folder, ledger_entries=ledger)


def find_connected_components(nodes, links) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in links:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def _compute_answers(folder: str, table: str, key: str) -> Rows:
    def count_and_sum(rows: Rows | None) -> tuple:
        if rows is None:
            return None, None
        return len(rows), sum((row["amount"] for row in rows), ZERO)

    return [
        {
            key: question[key],
            **dict(
                zip(
                    ANSWER_METRIC_COLUMNS,
                    (*count_and_sum(rows), value, *count_and_sum(group)),
                )
            ),
        }
        for question, _, rows in plain_answers.iter_expected_results(
            folder, read_table_rows(folder, table)
        )
        for value, group in (
            plain_answers.group_rows(question, rows) if rows else {None: None}
        ).items()
    ]


def _totals(all_lines: Rows, *keys: str):
    groups = defaultdict(list)
    for line in all_lines:
        groups[tuple(line[key] for key in keys)].append(line)
    for values, lines in groups.items():
        sums = {
            f"{side}_sum": sum(line[side] for line in lines)
            for side in ("debit", "credit")
        }
        yield dict(zip(keys, values), transaction_count=len(lines), **sums), lines


def _is_one_edit_apart(first: str, second: str) -> bool:
    while first and second and first[0] == second[0]:
        first, second = first[1:], second[1:]
    return first[1:] in (second, second[1:]) or first == second[1:]


def _summarize_content(data: bytes) -> dict:
    return {
        "file_bytes": data,
        "size_bytes": len(data),
        "content_sha256": hashlib.sha256(data).hexdigest(),
        "is_pdf": data[:4] == b"%PDF",
    }


def _decode_base64(text: str | None, altchars: str) -> dict | None:
    char_class = f"[A-Za-z0-9{re.escape(altchars)}]"
    encoded = re.sub("[\r\n]", "", "?" if text is None else text)
    if re.fullmatch(
        f"({char_class}{{4}})*({char_class}{{2}}==|{char_class}{{3}}=)?", encoded
    ):
        return _summarize_content(base64.b64decode(encoded, altchars))
    return None


def _read_distinct_messages(folder: str, table: str) -> Rows:
    messages_by_seq = {
        row["message_seq"]: row for row in read_table_rows(folder, table)
    }
    return [messages_by_seq[seq] for seq in sorted(messages_by_seq)]


def _parse_flat_messages(folder: str):
    for message in _read_distinct_messages(folder, "mail_flat"):
        files = [
            content | {"attachment_no": attachment_no}
            for attachment_no, attachment in enumerate(
                message["attachments"] or [], start=1
            )
            if attachment
            and attachment["odata_type"] == "#microsoft.graph.fileAttachment"
            if (content := _decode_base64(attachment["content_bytes"], "+/"))
        ]
        received_date = (message["received_text"] or "")[:10]
        yield message | {"provider": "flat", "stamp": received_date, "files": files}


def _walk_mime_parts(node: dict, depth: int = 1):
    for part in node.get("parts") or []:
        yield {
            "attachment_id": part.get("body", {}).get("attachmentId"),
            "depth": depth,
        }
        yield from _walk_mime_parts(part, depth + 1)


def _parse_mime_messages(folder: str):
    body_rows = read_table_rows(folder, "mail_bodies")
    bodies = {tuple(row.values())[:3]: row["body_data"] for row in body_rows}
    for message in _read_distinct_messages(folder, "mail_mime"):
        try:
            root = dict(json.loads(message["payload"]))
        except (TypeError, ValueError):
            continue
        headers = {
            header["name"]: header["value"] for header in root.get("headers", [])[::-1]
        }
        parts = [
            part | {"attachment_no": no}
            for no, part in enumerate(_walk_mime_parts(root), start=1)
        ]
        message_key = (message["account_id"], message["message_id"])
        yield message | {
            "provider": "mime",
            "subject": headers.get("Subject"),
            "stamp": headers.get("Date", "")[:16].translate(
                str.maketrans(" ", "_", ",")
            ),
            "attachments": [part for part in parts if part["attachment_id"]],
            "files": [
                part | content
                for part in parts
                if (
                    content := _decode_base64(
                        bodies.get((*message_key, part["attachment_id"])) or None, "-_"
                    )
                )
            ],
        }


def _route_messages(folder: str):
    routes = sorted(
        read_table_rows(folder, "mail_routes"), key=lambda route: route["bank"]
    )
    for message in (*_parse_flat_messages(folder), *_parse_mime_messages(folder)):
        subject = message["subject"] or ""
        sender_key = (message["provider"], (message["sender"] or "").lower())
        name_suffix = re.sub(
            r"[/\\]", "_", f"{subject.replace(':', '')}_{message['stamp']}"
        )
        for route in routes:
            subject_matches = (route["subject_query"] or "").lower() in subject.lower()
            sender_matches = sender_key == (route["provider"], route["sender"].lower())
            if subject_matches and sender_matches and message["attachments"]:
                file_name = f"{route['bank']}_{name_suffix}.pdf"
                yield message | {
                    "bank": route["bank"],
                    "subject": subject,
                    "file_name": file_name,
                }


def _land_attachments(folder: str, taken: set) -> Rows:
    first_by_key = {}
    for message in _route_messages(folder):
        for file in message["files"]:
            first_by_key.setdefault(
                (message["account_id"], message["file_name"]), message | file
            )
    return [file for file_key, file in first_by_key.items() if file_key not in taken]


def _list_file_names(folder: str, drop_folder: str) -> set:
    files = read_table_rows(folder, "statement_files")
    return {
        (row["account_id"], row["file_name"])
        for row in files
        if row["folder"] == drop_folder
    }


def _list_statements(folder: str, drop_folder: str) -> Rows:
    return [
        file | {"document_id": file["file_name"][:-4]}
        for file in read_table_rows(folder, "statement_files")
        if file["folder"] == drop_folder and file["file_name"].endswith(".pdf")
    ]


def _get_statement_key(row: dict) -> tuple:
    return row["account_id"], row["document_id"]


def _expand_year(digits: str) -> str:
    return f"20{digits}" if len(digits) == 2 else digits


def _parse_period_loose(text: str) -> str | None:
    """Try month names, then numeric patterns, at each offset; a pattern's matches never overlap."""
    for offset in range(len(text)):
        for month in MONTHS:
            abbreviation = "sept?" if month == "september" else month[:3]
            if match := re.match(
                rf"(?:{month}|{abbreviation})[-\s]*([0-9]{{2,4}})", text[offset:]
            ):
                return f"{month}_{_expand_year(match[1])}"
    last_match_ends = {
        re.compile("(?P<year>[0-9]{4})[-/](?P<month>[0-9]{2})"): 0,
        re.compile(r"(?<!\w)(?P<month>[0-9]{2})[-/](?P<year>[0-9]{2,4})"): 0,
    }
    for offset in range(len(text)):
        for pattern, last_end in last_match_ends.items():
            if offset >= last_end and (match := pattern.match(text, offset)):
                last_match_ends[pattern] = match.end()
                month_no = int(match["month"])
                year = _expand_year(match["year"])
                if month_no in range(1, 13) and int(year) // 100 == 20:
                    return f"{MONTHS[month_no - 1]}_{year}"
    return None


def _parse_period_strict(text: str) -> str | None:
    if match := re.search(rf"({'|'.join(MONTHS)})\s+([0-9]{{4}})", text):
        return "_".join(match.groups())
    offset = re.sub("[0-9]", "9", text).find("99-99-9999to99-99-9999")
    if offset >= 0 and (month_no := int(text[offset + 3 : offset + 5])) in range(1, 13):
        return f"{MONTHS[month_no - 1]}_{text[offset + 6 : offset + 10]}"
    return None


def _standardize_file_name(file: dict, parse_period) -> dict:
    old_name = file["file_name"]
    period = parse_period(old_name[:-4].lower())
    new_name = (
        f"{old_name.partition('_')[0]}bank_statement_{period}.pdf"
        if period
        else old_name
    )
    return {"new_name": new_name, "renamed": "N" if new_name == old_name else "Y"}


def _unlock_files(folder: str, files: Rows) -> Rows:
    password_rows = read_table_rows(folder, "account_passwords")
    passwords_by_account = {
        row["account_id"]: (row["pdf_passwords"] or "").split(",")
        for row in password_rows
    }
    return [
        file | _try_unlock(file, passwords_by_account.get(file["account_id"], [""]))
        for file in files
    ]


def _try_unlock(file: dict, passwords: list[str]) -> dict:
    signature, lock_header, body = [*file["file_bytes"].split(b"\n", 2), None, None][:3]
    if (
        signature != b"%PDF-STMT"
        or body is None
        or not re.fullmatch(rb"open|lock \S+ \S+", lock_header)
    ):
        return {"status": "unreadable"}
    result = {"status": "open"}
    if lock_header != b"open":
        _, salt, expected_hash = lock_header.decode().split(" ")
        secrets = [(salt + password).encode() for password in passwords]
        hashes = [hashlib.sha256(secret).hexdigest()[:16] for secret in secrets]
        if expected_hash not in hashes:
            return {"status": "no_password"}
        keystream = hashlib.shake_256(secrets[hashes.index(expected_hash)]).digest(
            len(body)
        )
        body = bytes(a ^ b for a, b in zip(body, keystream))
        result = {"status": "unlocked", "password_no": hashes.index(expected_hash) + 1}
    result["body_sha256"] = hashlib.sha256(body).hexdigest()
    return (
        result
        | _standardize_file_name(file, _parse_period_loose)
        | {"file_bytes": b"%PDF-STMT\nopen\n" + body}
    )


def _extract_cell_rows(file: dict) -> Rows:
    def make_row(status: str, position: tuple, cells: list | None = None) -> dict:
        return dict(zip(LINE_KEY, (*_get_statement_key(file), *position))) | {
            "status": status,
            "cells": cells,
        }

    prefix, _, body = file["file_bytes"].partition(b"%PDF-STMT\nopen\n")
    try:
        pages = zlib.decompress(b"" if prefix else body).decode().split("\n")
    except (zlib.error, UnicodeError):
        return [make_row("bad_file", (0, 0, 0))]
    rows = []
    for page_no, page in enumerate(pages, start=1):
        try:
            tables = pa.scalar(
                json.loads(page), pa.list_(pa.list_(pa.list_(pa.string())))
            ).as_py()
            rows += [
                make_row("row", (page_no, table_no, row_no), list(cells))
                for table_no, table in enumerate(tables, start=1)
                for row_no, cells in enumerate(table, start=1)
            ]
        except (TypeError, ValueError):
            rows.append(make_row("bad_page", (page_no, 0, 0)))
    return rows


def _ingest_cell_rows(folder: str, cell_rows: Rows) -> Rows:
    """Run the bank identification, parsing and enrichment SQL on the given cell rows."""
    raw_rows = make_arrow_table(SCHEMAS["raw_rows"], cell_rows)
    statements = run_sql(build_sql("identify_bank"), folder, raw_rows=raw_rows)
    bank_by_statement = {
        _get_statement_key(row): row["bank_name"] for row in statements
    }
    lines = run_sql(build_sql("parse_statement_rows"), folder, raw_rows=raw_rows)
    entries = [line | {"txn_id": txn_id} for txn_id, line in enumerate(lines)]
    for enriched in run_sql_on_entries("enrich_transactions", folder, entries):
        line = lines[enriched.pop("txn_id")]
        line.update(enriched, bank_name=bank_by_statement[_get_statement_key(line)])
    return lines
