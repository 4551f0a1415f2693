"""Test the spending report against each section's reference SQL and hand-computed values."""

import gzip
import json
import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from ledgermill.keys import GLOBAL_KEY
from ledgermill.operators import report
from ledgermill.plans import outputs, searches
from ledgermill.queries.summaries import spending_report, spending_report_all_accounts
from ledgermill.sources.tables import read_ledger, read_table
from tests.awkward_tables import make_ledger_entry
from tests.support import (
    assert_same_rows,
    make_df,
    select_columns,
    collect_rows,
    read_table_rows,
    tuples,
)

SECTIONS = (
    "overview_stats",
    "period_summary",
    "weekday_analysis",
    "category_breakdown",
    "top_expenses",
    "category_trends",
    "net_trends",
    "category_summary",
    "financial_overview",
    "rank_categories",
    "merchant_profiles",
    "merchant_concentration",
)


@pytest.fixture(scope="module")
def reports(spark, awkward_dir):
    return collect_rows(spending_report(spark, awkward_dir))


def flatten_report_sections(row):
    document = json.loads(row["report_json"])
    return document | document["temporal_analysis"] | document["categorical_analysis"]


def to_json_value(value):
    if isinstance(value, date):
        return str(value)
    return float(value) if isinstance(value, Decimal) else value


def test_key_metrics_match_report_json(reports):
    (analysis_id,) = {row["analysis_id"] for row in reports}
    assert re.fullmatch(r"\d{8}_\d{6}", analysis_id)
    assert {row["top_merchant"] is None for row in reports} == {True, False}
    for row in reports:
        sections = flatten_report_sections(row)
        by_rank = {
            item["rank_no"]: item["merchant_name"]
            for item in sections["merchant_profiles"]
        }
        counts = [
            item["total_unique_merchants"]
            for item in sections["merchant_concentration"]
        ]
        assert list(by_rank) == sorted(by_rank)
        assert (row["top_merchant"], row["total_unique_merchants"]) == (
            by_rank.get(1),
            sum(counts),
        )
        assert row["savings_rate"] == sections["financial_overview"]["savings_rate"]
        assert str(row["period_end"]) == sections["time_period"]["end"]


def test_all_accounts_report_matches_hand_computed_values(spark, rules, scratch):
    mart_description = "UPI/P2M/1/FRESH MART"
    cabs_description = "UPI/P2M/2/CITY CABS"
    rows = [
        make_ledger_entry(
            1, "2025-01-05", 100, category="GROCERY", description=mart_description
        ),
        make_ledger_entry(2, "2025-01-31", 0, 1000, category="SALARY", account_id=2),
        make_ledger_entry(
            3,
            "2025-02-04",
            150,
            category="GROCERY",
            description=mart_description,
            account_id=2,
        ),
        make_ledger_entry(4, "2025-02-10", 200, category="PERSONAL"),
        make_ledger_entry(
            5, "2025-04-05", 0, 30, category="GROCERY", description=mart_description
        ),
        make_ledger_entry(
            6, "2025-04-06", 50, category="TRANSPORT", description=cabs_description
        ),
    ]
    ledger_df = make_df(spark, "ledger_entries", rows)
    run_time = datetime(2025, 7, 1)
    report_df = report.spending_report(
        ledger_df, rules.settings, run_time, scratch, GLOBAL_KEY
    )
    (row,) = collect_rows(report.extract_key_metrics(report_df, GLOBAL_KEY))
    sections = flatten_report_sections(row)

    assert row["analysis_id"] == "20250701_000000"
    assert sections["overview_stats"]["median_debit"] == 75
    assert row["savings_rate"] == pytest.approx(51.4563, abs=1e-4)
    grocery_trend = sections["category_trends"][0]
    assert grocery_trend["monthly_amounts"] == {
        "2025-01": 100,
        "2025-02": 150,
        "2025-04": 0,
    }
    assert grocery_trend["volatility"] == pytest.approx(76.3763, abs=1e-4)
    assert grocery_trend["growth_rate"] == pytest.approx(-16.6667, abs=1e-4)
    assert list(sections["net_trends"][0]["monthly_net"].values()) == [-100, -150, 30]
    assert sections["category_summary"][1]["primary_activity"] == "inactive"
    mart_profile, cabs_profile = sections["merchant_profiles"]
    assert (mart_profile["average_transaction"], mart_profile["visit_frequency"]) == (
        83.33,
        "rare",
    )
    assert mart_profile["spending_consistency"] == pytest.approx(1 / 77.38)
    assert (cabs_profile["spending_consistency"], cabs_profile["visit_frequency"]) == (
        None,
        "regular",
    )
    assert cabs_profile["monthly_spending"] == {
        "2025-01": 0,
        "2025-02": 0,
        "2025-04": 50,
    }


def test_export_overwrites_previous_output(spark, warehouse):
    for txn_dates in (["2025-01-01", "2025-02-01"], ["2025-02-02", "2025-03-01"]):
        rows = [
            make_ledger_entry(txn_id, txn_date)
            for txn_id, txn_date in enumerate(txn_dates)
        ]
        outputs.export_json(make_df(spark, "ledger_entries", rows), warehouse)
    for export_type in ("monthly", "combined"):
        exported_df = spark.read.json(f"{warehouse.root}/exports/{export_type}")
        assert tuples(exported_df, "txn_date") == [("2025-02-02",), ("2025-03-01",)]
    partition_dirs = Path(warehouse.root, "exports", "monthly").glob("*/")
    assert sorted(path.name for path in partition_dirs) == [
        "month_year=2025-02",
        "month_year=2025-03",
    ]


def test_rejected_requests_are_published_with_reasons(spark, awkward_dir, warehouse):
    requests_df = read_table(spark, awkward_dir, "search_requests")
    searches.answer_requests(
        requests_df, "aggregate", read_ledger(spark, awkward_dir), warehouse
    )
    rejected_df = warehouse.result("refused_aggregate_requests")
    assert {reason for (reason,) in tuples(rejected_df, "refusal")} == {
        "unknown_kind",
        "bad_date_from",
        "bad_date_to",
        "unknown_group_field",
        "unknown_measure",
    }


def test_exports_are_complete_gzip_compressed_json_lines(spark, awkward_dir, warehouse):
    outputs.export_json(read_ledger(spark, awkward_dir), warehouse)
    expected = select_columns(
        read_table_rows(awkward_dir, "ledger_entries"), "txn_id", "description"
    )
    for export_type in ("monthly", "combined"):
        parts = [
            path.read_bytes()
            for path in Path(warehouse.root, "exports", export_type).rglob("part-*")
        ]
        decompressed = b"".join(map(gzip.decompress, parts))
        records = map(json.loads, decompressed.splitlines())
        assert_same_rows(select_columns(records, "txn_id", "description"), expected)
        assert sum(map(len, parts)) < len(decompressed) / 4
