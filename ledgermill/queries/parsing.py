"""Queries for configuration parsing, header detection and validation of extracted rows."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgermill.keys import STATEMENT_KEY
from ledgermill.operators import headers, parsing
from ledgermill.plans import inspection
from ledgermill.rules import IngestRules
from ledgermill.sources import config
from ledgermill.sources.tables import read_table
from ledgermill.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)
_MAX_LOGGED_PROBLEMS = 1000


def load_keyword_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized entries of all list-valued settings, in their configured order."""
    return config.parse_keyword_rules(read_table(spark, data_dir, "app_settings"))


def load_bank_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all banks' header aliases, logging invalid or incomplete layouts up to a limit."""
    layouts = read_table(spark, data_dir, "bank_layouts")
    for bank, problem, missing_fields in config.find_layout_problems(layouts).take(
        _MAX_LOGGED_PROBLEMS
    ):
        _log.warning(
            "Layout %s: %s, no alias for %s", bank, problem, ", ".join(missing_fields)
        )
    return config.parse_header_aliases(layouts)


def identify_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each statement's bank and whether a layout is configured for it."""
    raw_rows, rules = _load_rows_and_rules(spark, data_dir)
    return headers.identify_banks(raw_rows.select(*STATEMENT_KEY).distinct(), rules)


def detect_statement_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each statement's header row and its date, description and amount columns."""
    return headers.statement_headers(*_load_rows_and_rules(spark, data_dir))


def unmatched_header_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched header cells, as candidates for new layout aliases."""
    return headers.unmatched_header_cells(*_load_rows_and_rules(spark, data_dir))


def split_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extracted row's validation outcome and store rejected rows with their cells."""
    return inspection.validate_cell_rows(
        *_load_rows_and_rules(spark, data_dir), Warehouse.temporary(spark)
    )


def parse_statement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse extracted transaction rows into typed date, description and amount columns."""
    validated_rows = parsing.judge_rows(*_load_rows_and_rules(spark, data_dir))
    return parsing.accepted_lines(validated_rows).drop("bank_name")


def _load_rows_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, IngestRules]:
    return read_table(spark, data_dir, "raw_rows"), config.load_ingest_rules(
        spark, data_dir
    )
