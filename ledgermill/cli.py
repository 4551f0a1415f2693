"""Command-line interface: ``python -m ledgermill COMMAND --data FOLDER --warehouse FOLDER``."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgermill.keys import ACCOUNT_KEY, GLOBAL_KEY
from ledgermill.operators import criteria, files, requests
from ledgermill.plans import (
    acquire,
    folder_workflow,
    ingest,
    inspection,
    learning,
    maintenance,
    outputs,
    searches,
    sync,
    totals,
    workflow,
)
from ledgermill.queries.catalog import get_all_queries
from ledgermill.relational import union_by_name
from ledgermill.rules import IngestRules, Settings
from ledgermill.session import build_session
from ledgermill.sources import config
from ledgermill.sources.drop_folders import DropFolders
from ledgermill.sources.formats import CONTAINER, PdfFormat, StatementFormat
from ledgermill.sources.scratch import Scratch
from ledgermill.sources.tables import MailTables, read_mail, read_table
from ledgermill.sources.warehouse import Warehouse
from ledgermill.streaming import arrivals, running_totals
from ledgermill.streaming.inbox import run_available_now, read_table_stream

_MAX_DISPLAY_ROWS = 25


class CommandContext:
    """Parsed options for a command, with accessors for the inputs they refer to."""

    def __init__(
        self, spark: SparkSession, options: argparse.Namespace, scratch: Scratch
    ):
        self.spark = spark
        self.options = options
        self.scratch = scratch
        self.warehouse = Warehouse(spark, options.warehouse)

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.options.data, name)

    def arriving(self, name: str) -> DataFrame:
        """Read an input table as a file stream from its inbox folder."""
        folder = f"{self.options.inbox}/{name}"
        return read_table_stream(self.spark, folder, name, self.options.max_batch_bytes)

    def ledger(self) -> DataFrame:
        """Read the ledger selected by ``--ledger``."""
        if self.options.ledger == "ingested":
            return ingest.read_as_ledger(self.warehouse, self.settings)
        if self.options.ledger == "maintained":
            return self.warehouse.entries.read()
        return self.table("ledger_entries")

    @cached_property
    def settings(self) -> Settings:
        """The configured keyword lists and ledger name."""
        return config.load_settings(self.spark, self.options.data)

    @cached_property
    def rules(self) -> IngestRules:
        """The ingestion rules: settings and bank layouts."""
        rules = config.load_ingest_rules(
            self.spark, self.options.data, self.options.layouts
        )
        return dataclasses.replace(rules, keep_broken_atm=self.options.keep_broken_atm)

    def folders(self, root: str) -> DropFolders:
        """Return the drop folders of all accounts, or the single folder for ``--account``."""
        return DropFolders(root, self.options.account)

    @cached_property
    def routes(self) -> DataFrame:
        """The mail routes for the bank selected by ``--bank``."""
        return config.load_routes(self.spark, self.options.data, self.options.bank)

    @cached_property
    def file_format(self) -> StatementFormat:
        """The reader for statement files."""
        return PdfFormat() if self.options.pdf else CONTAINER


def download(run: CommandContext) -> None:
    """Land statement attachments from the mail exports; with --locked, also save them as files."""
    messages = read_mail(run.spark, run.options.data)
    only_pdfs = run.options.only_pdfs
    if run.options.locked:
        locked = run.folders(run.options.locked)
        folder_workflow.download_attachments(
            messages, run.routes, locked, run.warehouse, only_pdfs
        )
    else:
        existing = files.filter_by_folder(run.table("statement_files"), files.LOCKED)
        acquire.download_attachments(
            messages, run.routes, run.warehouse, existing, only_pdfs
        )
    run.warehouse.skipped_attachments.read().groupBy("problem").count().show()


def unlock(run: CommandContext) -> None:
    """Unlock landed and input-table files, or files on disk from --locked into --unlocked."""
    passwords = run.table("account_passwords")
    roots = (run.options.locked, run.options.unlocked)
    if all(roots):
        unlock_args = (run.warehouse, run.file_format, run.options.reread)
        folder_workflow.unlock(*map(run.folders, roots), passwords, *unlock_args)
    elif any(roots):
        raise SystemExit("Give both --locked and --unlocked, or neither")
    else:
        input_files = run.table("statement_files")
        landed = workflow.read_landed_for_unlock(run.warehouse)
        locked = union_by_name(
            landed, files.select_statement_files(input_files, files.LOCKED)
        )
        existing = files.filter_by_folder(input_files, files.UNLOCKED)
        acquire.unlock_statements(
            locked, passwords, run.warehouse, existing, run.file_format
        )
    run.warehouse.unlock_log.read().groupBy("status").count().show()


def ingest_statements(run: CommandContext) -> None:
    """Parse statements into enriched transactions; from folders, load only new or changed files."""
    source = run.options.source
    ingest_args = (run.rules, run.warehouse, run.file_format)
    if source == "cells":
        counts = ingest.ingest_cell_rows(
            run.table("raw_rows"), run.rules, run.warehouse
        )
    elif source == "warehouse":
        counts = ingest.ingest_files(run.warehouse.unlocked_files.read(), *ingest_args)
    elif source == "files":
        statements = files.select_statement_files(
            run.table("statement_files"), files.UNLOCKED
        )
        counts = ingest.ingest_files(statements, *ingest_args)
    else:
        counts = sync.sync_folders(
            run.folders(source), *ingest_args, run.options.reread
        )
    print(counts)


def mail_to_ledger(run: CommandContext) -> None:
    """Run the download, unlock and ingest stages end to end."""
    messages = read_mail(run.spark, run.options.data)
    passwords = run.table("account_passwords")
    counts = workflow.run_mail_to_ledger(
        messages, run.routes, passwords, run.rules, run.warehouse, run.file_format
    )
    print(counts)
    failures(run)


def failures(run: CommandContext) -> None:
    """Publish the files that failed to load into the ledger, with the failing stage and reason."""
    failed_files = workflow.failed_files(run.warehouse, run.settings)
    run.warehouse.publish("failed_files", failed_files).groupBy(
        "stage", "reason"
    ).count().show()


def inspect_input(run: CommandContext) -> None:
    """Publish which attachments or cell rows would be rejected, without loading any data."""
    if run.options.input == "cells":
        outcomes = inspection.validate_cell_rows(
            run.table("raw_rows"), run.rules, run.warehouse
        )
        outcomes.groupBy("outcome").count().show()
    else:
        flat, mime, bodies = read_mail(run.spark, run.options.data)
        inspection.list_flat_attachments(flat, run.warehouse)
        inspection.list_mime_attachments(mime, bodies, run.warehouse)


def report(run: CommandContext) -> None:
    """Write each account's spending report as JSON, or one report for all accounts."""
    period = (run.options.date_from, run.options.date_to)
    run_time = run.options.run_time or datetime.now(UTC)
    group_key = GLOBAL_KEY if run.options.whole_book else ACCOUNT_KEY
    outputs.write_reports(
        run.ledger(), run.settings, run.warehouse, run_time, *period, group_key
    )


def answer(run: CommandContext) -> None:
    """Answer account owners' saved search requests or natural-language questions."""
    kind, ledger = run.options.kind, run.ledger()
    if kind == "questions":
        questions = run.table("expense_questions")
        searches.answer_questions(
            questions, ledger, run.settings, run.warehouse, run.options.today
        )
    elif kind == "breakdown":
        saved_requests = run.table("search_requests")
        searches.break_down_requests(
            saved_requests, ledger, run.settings, run.warehouse
        )
    else:
        searches.answer_requests(
            run.table("search_requests"), kind, ledger, run.warehouse
        )


def search(run: CommandContext) -> None:
    """Run searches from a JSON Lines file; each line gives the criteria, sort order and limit."""
    fields = {
        "question_id": "bigint",
        "account_id": "bigint",
        **criteria.CRITERIA_TYPES,
    }
    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    search_specs = run.spark.read.json(run.options.file, schema, mode="FAILFAST")
    job = searches.total_searches if run.options.totals else searches.run_searches
    job(search_specs, run.ledger(), run.settings, run.warehouse).show(_MAX_DISPLAY_ROWS)


def export(run: CommandContext) -> None:
    """Export the ledger as monthly and combined JSON."""
    outputs.export_json(run.ledger(), run.warehouse)


def maintain(run: CommandContext) -> None:
    """Run a maintenance task on the maintained ledger."""
    _MAINTENANCE_TASKS[run.options.task](run)


def add_to_totals(run: CommandContext) -> None:
    """Merge the ledger rows in the data folder into the monthly totals as one numbered batch."""
    if not totals.merge_batch(
        run.table("ledger_entries"), run.options.batch, run.warehouse
    ):
        print(f"Batch {run.options.batch} was added before")


def learn(run: CommandContext) -> None:
    """Suggest categories, forecast spending or segment the accounts."""
    cutoff = run.options.today or date.today()
    if run.options.model == "categories":
        learning.suggest_categories(run.ledger(), cutoff, run.warehouse)
        summary_table = "suggestion_accuracy"
    elif run.options.model == "forecast":
        learning.forecast_spend(run.ledger(), cutoff, run.warehouse)
        summary_table = "forecast_error"
    else:
        learning.segment_accounts(run.ledger(), run.warehouse)
        summary_table = "segment_profiles"
    run.warehouse.result(summary_table).show(_MAX_DISPLAY_ROWS, truncate=False)


def stream(run: CommandContext) -> None:
    """Process the files added to INBOX/<table> since the last run."""
    writer = _STREAMS[run.options.job](run)
    if run.options.every:
        writer.trigger(processingTime=run.options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def query(run: CommandContext) -> None:
    """Run a predefined query on the input tables, publish its result and show the first rows."""
    result = get_all_queries()[run.options.name](run.spark, run.options.data)
    run.warehouse.publish(run.options.name, result).show(_MAX_DISPLAY_ROWS, truncate=40)


def _prepare_new_lines(run: CommandContext) -> DataFrame:
    return maintenance.prepare_lines(run.table("raw_rows"), run.rules, run.scratch)


def _refresh_warehouse(run: CommandContext) -> None:
    edits = run.table("category_edits")
    print(
        maintenance.update_ledger(
            _prepare_new_lines(run), edits, run.settings, run.warehouse
        )
    )


_MAINTENANCE_TASKS = {
    "all": _refresh_warehouse,
    "import": lambda run: maintenance.import_entries(
        run.table("ledger_entries"), run.warehouse
    ),
    "post": lambda run: maintenance.append_lines(
        ingest.read_as_ledger(run.warehouse, run.settings), run.warehouse
    ),
    "append": lambda run: maintenance.append_lines(
        _prepare_new_lines(run), run.warehouse
    ),
    "replace": lambda run: maintenance.replace_statements(
        _prepare_new_lines(run), run.warehouse
    ),
    "dedupe": lambda run: maintenance.deduplicate_entries(run.warehouse),
    "edits": lambda run: maintenance.apply_edits(
        run.table("category_edits"), run.warehouse, run.scratch
    ),
    "recategorize": lambda run: maintenance.recategorize(
        run.table("category_edits"), run.settings, run.warehouse, run.scratch
    ),
    "compact": lambda run: run.warehouse.entries.compact(),
}

_STREAMS = {
    "attachments": lambda run: arrivals.land_attachments(
        MailTables(
            run.arriving("mail_flat"),
            run.arriving("mail_mime"),
            run.table("mail_bodies"),
        ),
        run.routes,
        run.warehouse,
        files.filter_by_folder(run.table("statement_files"), files.LOCKED),
    ),
    "statements": lambda run: arrivals.ingest_statements(
        run.arriving("statement_files"), run.rules, run.warehouse, run.file_format
    ),
    "edits": lambda run: arrivals.track_edits(
        run.arriving("category_edits"), run.ledger(), run.warehouse
    ),
    "totals": lambda run: running_totals.track_category_totals(
        run.arriving("ledger_entries"), run.warehouse
    ),
    "balances": lambda run: running_totals.track_balances(
        run.arriving("ledger_entries"), run.settings, run.warehouse
    ),
}

_OPTIONS = {
    "--data": {"required": True, "help": "folder with the input tables"},
    "--warehouse": {
        "required": True,
        "help": "folder for the stored tables and results",
    },
    "--bank": {
        "default": config.ALL_BANKS,
        "help": "one bank of the mail routes, or all",
    },
    "--pdf": {"action": "store_true", "help": "the statement files are real PDFs"},
    "--only-pdfs": {
        "action": "store_true",
        "help": "skip logos and other attached files",
    },
    "--keep-broken-atm": {
        "action": "store_true",
        "help": "accept withdrawals that lack fields",
    },
    "--source": {
        "default": "warehouse",
        "help": "warehouse (the unlocked files), files, cells, or a root of drop folders",
    },
    "--account": {
        "type": int,
        "help": "the folders are plain ones with this account's files",
    },
    "--locked": {
        "metavar": "FOLDER",
        "help": "where the files lie as they were downloaded",
    },
    "--unlocked": {
        "metavar": "FOLDER",
        "help": "where to save the renamed, open files",
    },
    "--reread": {
        "action": "store_true",
        "help": "also open files of unchanged size and time",
    },
    "--totals": {
        "action": "store_true",
        "help": "total each search by its group_field",
    },
    "--whole-book": {"action": "store_true", "help": "take all accounts as one"},
    "--layouts": {
        "metavar": "FILE",
        "help": "JSON layouts by bank, in place of bank_layouts",
    },
    "--ledger": {"choices": ("input", "ingested", "maintained"), "default": "input"},
    "--from": {"dest": "date_from", "metavar": "YYYY-MM-DD"},
    "--to": {"dest": "date_to", "metavar": "YYYY-MM-DD"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the time that names the report",
    },
    "--today": {"type": date.fromisoformat, "help": "the day to take as today"},
    "--inbox": {
        "required": True,
        "help": "folder with one folder of Parquet files per table",
    },
    "--every": {"metavar": "INTERVAL", "help": "keep running, such as '5 minutes'"},
    "--max-batch-bytes": {"type": int, "help": "the most input for one micro-batch"},
    "kind": {"choices": (requests.FIND, requests.AGGREGATE, "breakdown", "questions")},
    "input": {"choices": ("attachments", "cells")},
    "file": {"help": "the searches"},
    "task": {"choices": _MAINTENANCE_TASKS},
    "batch": {"type": int},
    "model": {"choices": ("categories", "forecast", "segments")},
    "job": {"choices": _STREAMS},
    "name": {
        "choices": get_all_queries(),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
}

_PARSING_OPTIONS = ("--pdf", "--layouts", "--keep-broken-atm")

_COMMANDS: dict[str, tuple[Callable[[CommandContext], None], Sequence[str]]] = {
    "download": (download, ["--bank", "--only-pdfs", "--locked", "--account"]),
    "unlock": (unlock, ["--pdf", "--locked", "--unlocked", "--account", "--reread"]),
    "ingest": (
        ingest_statements,
        ["--source", "--account", "--reread", *_PARSING_OPTIONS],
    ),
    "run": (mail_to_ledger, ["--bank", *_PARSING_OPTIONS]),
    "failures": (failures, []),
    "inspect": (inspect_input, ["input", *_PARSING_OPTIONS]),
    "report": (report, ["--ledger", "--from", "--to", "--run-time", "--whole-book"]),
    "search": (search, ["file", "--ledger", "--totals"]),
    "answer": (answer, ["kind", "--ledger", "--today"]),
    "export": (export, ["--ledger"]),
    "maintain": (maintain, ["task", *_PARSING_OPTIONS]),
    "totals": (add_to_totals, ["batch"]),
    "learn": (learn, ["model", "--ledger", "--today"]),
    "stream": (
        stream,
        [
            "job",
            "--inbox",
            "--every",
            "--max-batch-bytes",
            "--bank",
            "--ledger",
            *_PARSING_OPTIONS,
        ],
    ),
    "query": (query, ["name"]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is given."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session()
    with Scratch(spark) as scratch:
        options.action(CommandContext(spark, options, scratch))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgermill")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (action, option_names) in _COMMANDS.items():
        help_text = inspect.getdoc(action)
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.set_defaults(action=action)
        for option in ("--data", "--warehouse", *option_names):
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.choices["query"].epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query_fn)}"
        for name, query_fn in get_all_queries().items()
    )
    return parser
