"""Test the download, unlock and ingest jobs: rejected records, restarts and reruns."""

from dataclasses import replace

import pytest
from ledgermill.operators import files, mime
from ledgermill.plans import acquire, inspection
from ledgermill.sources.config import load_routes
from ledgermill.sources.tables import read_mail, read_table
from tests.awkward_tables import HEADER, NOON, make_cell_rows, make_valid_statement
from tests.support import make_df, tuples

SAMPLE_STATEMENT_ROW = ["1-4-2025", "POS", "1", "", "3"]


def statement_files(spark, folder, **contents):
    indexed_files = enumerate(contents.items())
    rows = [
        (file_id, 1, folder, f"{name}.pdf", content, NOON)
        for file_id, (name, content) in indexed_files
    ]
    return files.select_statement_files(make_df(spark, "statement_files", rows), folder)


def test_only_pdfs_prevents_logo_from_taking_statement_file_name(
    spark, awkward_dir, warehouse
):
    messages = read_mail(spark, awkward_dir)
    routes = load_routes(spark, awkward_dir, "east")
    acquire.download_attachments(messages, routes, warehouse, only_pdfs=True)
    tables = (warehouse.landed_files, warehouse.skipped_attachments)
    landed_df, skipped_df = (
        table.read().where("file_name LIKE '%logo%'") for table in tables
    )
    assert tuples(landed_df, "attachment_no") == [(2,)]
    assert tuples(skipped_df, "attachment_no", "problem") == [(1, "not_pdf")]


def test_unlock_retries_failures_and_stores_no_password(spark, warehouse):
    # These are dummy passwords used only for testing.
    locked_df = statement_files(
        spark,
        "locked",
        n_may25=make_valid_statement("1"),
        n_may2025=make_valid_statement("2", password="hidden-word"),
    )
    for candidate_passwords in ("wrong-word", "wrong-word,hidden-word"):
        passwords_df = make_df(spark, "account_passwords", [(1, candidate_passwords)])
        acquire.unlock_statements(locked_df, passwords_df, warehouse)
    log_df = warehouse.unlock_log.read()
    unlocked_df = warehouse.unlocked_files.read()
    assert tuples(log_df, "status", "password_no", "name_clash") == [
        ("open", None, True),
        ("unlocked", 2, True),
    ]
    assert tuples(unlocked_df, "file_id", "file_bytes") == [
        (0, make_valid_statement("1")),
        (1, make_valid_statement("2")),
    ]
    assert "-word" not in str(log_df.collect() + unlocked_df.collect())


def test_dry_runs_publish_rejected_records(spark, awkward_dir, rules, warehouse):
    flat_df, mime_df, bodies_df = read_mail(spark, awkward_dir)
    inspection.list_flat_attachments(flat_df, warehouse)
    assert tuples(warehouse.result("undecodable_flat_attachments")) == [
        (4, 1, 1, "no_content"),
        *((4, message_seq, 1, "bad_base64") for message_seq in range(2, 7)),
    ]
    inspection.list_mime_attachments(mime_df, bodies_df, warehouse)
    assert tuples(
        warehouse.result("undecodable_mime_attachments"), "message_seq", "problem"
    ) == [
        (0, "bad_base64"),
        *[(0, "no_content")] * 2,
        *((message_seq, "bad_payload") for message_seq in (5, 6, 7)),
    ]
    raw_df = make_df(
        spark, "raw_rows", make_cell_rows("north", [HEADER, SAMPLE_STATEMENT_ROW])
    )
    inspection.validate_cell_rows(raw_df, rules, warehouse)
    rejected_df = warehouse.result("rejected_rows")
    assert tuples(rejected_df, "cells", "reason") == [(HEADER, "before_header")]


def test_mime_parts_have_no_depth_limit(spark):
    depth = 20_000
    payload = '{"parts": [' * depth + '{"body": {"attachmentId": "a"}}' + "]}" * depth
    outlines_df = mime.parse_outlines(
        make_df(spark, "mail_mime", [(1, 1, "m", None, payload)])
    )
    assert outlines_df.first().attachments == [(depth, depth, "a")]
