"""JSON outputs for downstream consumers: spending reports and ledger exports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from ledgermill.functions import dates
from ledgermill.keys import ACCOUNT_KEY
from ledgermill.operators import report, search
from ledgermill.rules import Settings
from ledgermill.sources.layout import BUCKET_COLUMN
from ledgermill.sources.scratch import Scratch
from ledgermill.sources.warehouse import Warehouse


def write_reports(
    ledger: DataFrame,
    settings: Settings,
    warehouse: Warehouse,
    run_time: datetime,
    date_from: str | None = None,
    date_to: str | None = None,
    by: Sequence[str] = ACCOUNT_KEY,
) -> DataFrame:
    """Export one JSON report per account with rows in the date range, and read the reports back.

    The export overwrites ``spending_reports``. With ``by=GLOBAL_KEY``, a single report covering all
    accounts overwrites ``whole_book_report`` instead.
    """
    transactions = search.find_in_range(ledger, date_from, date_to)
    with Scratch(warehouse.spark) as scratch:
        reports = report.spending_report(transactions, settings, run_time, scratch, by)
        return warehouse.export(
            "spending_reports" if by else "whole_book_report", reports
        )


def export_json(ledger: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Export the ledger both partitioned by month and unpartitioned, and read both exports back.

    The files are gzip-compressed because JSON repeats every field name in every record.
    """
    ledger = ledger.drop(BUCKET_COLUMN)
    by_month = ledger.withColumn("month_year", dates.month_label("txn_date"))
    return {
        "monthly": warehouse.export("monthly", by_month, "month_year", compress=True),
        "combined": warehouse.export("combined", ledger, compress=True),
    }
