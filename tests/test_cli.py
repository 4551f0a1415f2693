"""End-to-end CLI tests that run commands in sequence, as a user would."""

import json
import shutil
from pathlib import Path

import pytest

from ledgermill.cli import main
from tests.awkward_tables import LAYOUTS, make_valid_statement
from tests.support import read_table_rows, tuples


@pytest.fixture
def command(spark, awkward_dir, warehouse):
    def run_cli(command_line):
        main(
            [
                *command_line.split(),
                "--data",
                awkward_dir,
                "--warehouse",
                warehouse.root,
            ],
            spark,
        )

    return run_cli


def test_pipeline_from_mail_download_to_report(command, warehouse, rules):
    for command_line in ("download --bank north", "unlock", "ingest", "maintain post"):
        command(command_line)
    command("report --ledger ingested --from 2025-04-01 --run-time 2025-07-01T08:00")
    txn_count = warehouse.ingest_target(rules.settings).transactions.read().count()
    assert warehouse.entries.read().count() == txn_count > 0
    part_files = Path(warehouse.root, "exports", "spending_reports").glob("part-*.json")
    documents = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    assert {document["analysis_id"] for document in documents} == {"20250701_080000"}
    assert (
        sum(document["overview_stats"]["total_transactions"] for document in documents)
        == txn_count
    )


def test_ingests_account_directory_with_layout_file(
    command, tmp_path, warehouse, rules
):
    layouts_path = tmp_path / "banks.json"
    layouts_path.write_text(json.dumps({"WEST": LAYOUTS["NORTH"]}, indent=2))
    (tmp_path / "west_april.pdf").write_bytes(make_valid_statement("4", "6"))
    command(f"ingest --source {tmp_path} --account 9 --layouts {layouts_path}")
    transactions_df = warehouse.ingest_target(rules.settings).transactions.read()
    assert tuples(transactions_df, "account_id", "bank_name", "debit") == [
        (9, "WEST BANK", 4),
        (9, "WEST BANK", 6),
    ]


def test_unlocks_and_ingests_directory_of_locked_files(
    command, tmp_path, warehouse, rules, stop_at
):
    locked_dir = tmp_path / "locked"
    unlocked_dir = tmp_path / "unlocked"
    unlock_command = (
        f"unlock --locked {locked_dir} --unlocked {unlocked_dir} --account 1"
    )
    locked_dir.mkdir()
    # These are dummy passwords used only for testing.
    (locked_dir / "north_May 2025.pdf").write_bytes(
        make_valid_statement("4", password="old")
    )
    (locked_dir / "north_June 2025.pdf").write_bytes(
        make_valid_statement("5", password="forgotten")
    )
    with stop_at("saved_files"):
        command(unlock_command)
    command(unlock_command)
    standard_path = unlocked_dir / "northbank_statement_may_2025.pdf"
    assert list(unlocked_dir.iterdir()) == [standard_path]

    (locked_dir / "north_2025-05.pdf").write_bytes(
        make_valid_statement("6", password="old")
    )
    command(unlock_command)
    (new_path,) = set(unlocked_dir.iterdir()) - {standard_path}
    assert (standard_path.read_bytes(), new_path.read_bytes()) == (
        make_valid_statement("4"),
        make_valid_statement("6"),
    )
    assert tuples(warehouse.unlock_log.read(), "name_clash") == [
        (True,),
        (True,),
        (None,),
    ]

    command(f"ingest --source {unlocked_dir} --account 1")
    standard_path.write_bytes(make_valid_statement("99"))
    command(f"ingest --source {unlocked_dir} --account 1")
    transactions_df = warehouse.ingest_target(rules.settings).transactions.read()
    assert tuples(transactions_df, "bank_name", "debit") == [
        ("NORTH BANK", 6),
        ("NORTH BANK", 99),
    ]
    command("failures")
    assert tuples(warehouse.result("failed_files")) == [
        (1, "north_June 2025.pdf", "unlock", "no_password"),
    ]


def test_download_saves_attachments_without_overwriting_files(command, tmp_path):
    locked_dir = tmp_path / "locked"
    locked_dir.mkdir()
    (locked_dir / "east__.pdf").write_bytes(b"mine")
    for _ in range(2):
        command(f"download --bank east --locked {locked_dir} --account 2")
        assert {file.name: file.read_bytes() for file in locked_dir.iterdir()} == {
            "east__.pdf": b"mine",
            "east_statement (100%)_2025-05-02.pdf": make_valid_statement(
                "7", "8", password="old"
            ),
        }


def test_search_reads_criteria_from_file(command, tmp_path, warehouse):
    search = {
        "question_id": 1,
        "account_id": 30,
        "sort_order": "largest",
        "row_limit": 2,
    }
    search["spans"] = [{"last": "2025-04-30"}]
    (tmp_path / "searches.json").write_text(json.dumps(search))
    command(f"search {tmp_path / 'searches.json'}")
    assert tuples(warehouse.result("search_results"), "rank_no", "amount") == [
        (1, 504),
        (2, 503),
    ]


def test_stream_reads_inbox_directory(command, awkward_dir, tmp_path, warehouse):
    (tmp_path / "ledger_entries").mkdir()
    shutil.copy(f"{awkward_dir}/ledger_entries.parquet", tmp_path / "ledger_entries")
    command(f"stream balances --inbox {tmp_path} --max-batch-bytes 1000")
    txn_count = sum(
        row.transaction_count for row in warehouse.latest_balances.read().collect()
    )
    assert txn_count == len(read_table_rows(awkward_dir, "ledger_entries"))


def test_query_prints_result_and_rejects_unknown_name(command, capsys):
    command("query filtered_total")
    assert "turnover_mean" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        command("query no_such_query")
