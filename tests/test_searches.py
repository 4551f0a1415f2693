"""Test search results, totals and row limits against a brute-force reference, and check query cost."""

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgermill.operators import criteria, pairing, range_totals, ranking
from ledgermill.operators.records import FIELD_TYPES
from ledgermill.plans import searches
from ledgermill.queries.catalog import build_sql
from ledgermill.sources.tables import read_ledger
from tests.support import (
    assert_same_rows,
    make_df,
    run_sql,
    count_shuffled_rows_by_column,
    read_table_rows,
    tuples,
)

SEARCH_SCHEMA = ", ".join(
    f"{name} {data_type}"
    for name, data_type in {
        "question_id": "bigint",
        "account_id": "bigint",
        **criteria.CRITERIA_TYPES,
    }.items()
)


@pytest.fixture(scope="module")
def records(awkward_dir):
    rows_by_txn_id = {
        row["txn_id"]: row for row in read_table_rows(awkward_dir, "ledger_entries")
    }
    for query in ("enrich_transactions", "counterparty_details"):
        for derived_row in run_sql(build_sql(query), awkward_dir):
            rows_by_txn_id[derived_row["txn_id"]] |= derived_row
    banks_by_document_id = {
        row["document_id"]: row
        for row in run_sql(build_sql("document_banks"), awkward_dir)
    }
    return [
        row | banks_by_document_id[row["document_id"]]
        for row in rows_by_txn_id.values()
    ]


@pytest.fixture(scope="module")
def wanted(records):
    """Generate random searches covering every criterion, with values sampled from the ledger."""
    rng, search_rows = random.Random(1), []

    def random_date_or_none():
        return rng.choice((None, date(2024, 11, 1) + timedelta(rng.randrange(330))))

    for question_id in range(1500):
        sample_record = rng.choice(records)
        record_criteria = {name: sample_record[name] for name in FIELD_TYPES} | {
            f"{bound}_{name}": sample_record.get(name, sample_record["debit"])
            for bound in ("min", "max")
            for name in ("amount", "debit", "credit", "balance")
        }
        record_criteria |= {
            "keyword": sample_record["description"][1:5],
            "category": sample_record["category"].lower(),
        }
        common_criteria = {
            "spans": [
                {"first": random_date_or_none(), "last": random_date_or_none()}
                for _ in range(rng.randrange(4))
            ],
            "date_from": "2025-02-30",
            "date_to": "2025-06-31",
            "min_debit": rng.choice(records)["debit"],
            "measure_name": rng.choice(criteria.MEASURES),
            "sort_order": rng.choice(criteria.SORT_ORDERS),
            "row_limit": rng.choice((0, 1, 3, 40, 2000)),
            "group_field": rng.choice(list(FIELD_TYPES)),
        }
        selected_criteria = rng.sample(list(common_criteria.items()), 4) + rng.sample(
            list(record_criteria.items()), 1
        )
        search_rows.append(
            {
                "question_id": question_id,
                "account_id": sample_record["account_id"],
                **dict(selected_criteria),
            }
        )
    return search_rows


def brute_force_search(search: dict, records: list[dict]) -> list[dict]:
    def matches_criterion(row, name, value):
        txn_date = row["txn_date"]
        if name == "spans":
            return any(
                (span["first"] or txn_date) <= txn_date <= (span["last"] or txn_date)
                for span in value
            )
        if name.startswith("date_"):
            return (
                str(txn_date) >= value
                if name == "date_from"
                else str(txn_date) <= value
            )
        if name.startswith(("min_", "max_")):
            return row[name[4:]] >= value if "min_" in name else row[name[4:]] <= value
        if name == "keyword":
            return value.upper() in row["description"].upper()
        return str(row.get(name, value)).upper() == str(value).upper()

    columns_by_measure = {"credit": ["credit"], "turnover": ["debit", "credit"]}
    amount_columns = columns_by_measure.get(search.get("measure_name"), ["debit"])
    account_rows = [row for row in records if row["account_id"] == search["account_id"]]
    rows = [
        row | {"amount": sum(row[column] for column in amount_columns)}
        for row in account_rows
    ]
    for name, value in search.items():
        rows = [
            row for row in rows if value is None or matches_criterion(row, name, value)
        ]
    sort_order = search.get("sort_order", "earliest")
    sort_field = "amount" if sort_order in ("smallest", "largest") else "txn_date"
    rows.sort(
        key=lambda row: row[sort_field], reverse=sort_order in ("latest", "largest")
    )
    return rows[: search.get("row_limit")]


def prepared(spark, rows):
    return criteria.prepare_searches(
        criteria.validate_searches(make_df(spark, SEARCH_SCHEMA, rows))
    ).searches


def make_high_volume_account(spark, num_rows: int):
    """Build two years of transactions for one account, with a third of the debits set to zero."""
    return spark.range(num_rows).selectExpr(
        "id AS txn_id",
        "1L AS account_id",
        "DATE'2024-01-01' + int(id % 730) AS txn_date",
        "IF(id % 2 = 0, 'RENT', 'OTHER') AS category",
        "CAST(IF(id % 3 = 0, 0, 1e6 / (1 + id * 7919 % 9973)) AS decimal(18,2)) AS debit",
        "CAST(0 AS decimal(18,2)) AS credit",
    )


def test_totals_by_any_field_on_any_criteria(
    spark, awkward_dir, rules, warehouse, records, wanted
):
    expected = []
    for search in wanted:
        amounts_by_group = defaultdict(list)
        group_field = search.get("group_field", "all")
        for row in brute_force_search(search, records):
            value = row.get(group_field, "all")
            group_label = str(value).lower() if isinstance(value, bool) else str(value)
            amounts_by_group["(none)" if value is None else group_label].append(
                row["amount"]
            )
        for value, amounts in amounts_by_group.items():
            summary = (
                search["account_id"],
                len(amounts),
                sum(amounts),
                float(sum(amounts) / len(amounts)),
            )
            expected.append((search["question_id"], group_field, value, *summary))

    invalid_searches = [
        {"question_id": -1, "group_field": "mood"},
        {"question_id": -2, "date_to": "May"},
    ]
    searches_df = make_df(spark, SEARCH_SCHEMA, wanted + invalid_searches)
    ledger = read_ledger(spark, awkward_dir)
    totals_df = searches.total_searches(searches_df, ledger, rules.settings, warehouse)
    assert_same_rows(totals_df, [dict(zip(totals_df.columns, row)) for row in expected])
    assert {row[1] for row in expected} == {"all", *FIELD_TYPES}
    assert tuples(warehouse.result("refused_searches"), "question_id", "doubt") == [
        (-2, "A date bound must be written YYYY-MM-DD."),
        (-1, "There is no such field."),
    ]


def test_lists_on_any_criteria(spark, awkward_dir, rules, warehouse, records, wanted):
    searches_df = make_df(spark, SEARCH_SCHEMA, wanted)
    ledger = read_ledger(spark, awkward_dir)
    results_df = searches.run_searches(searches_df, ledger, rules.settings, warehouse)
    assert tuples(results_df, "question_id", "rank_no", "txn_id") == [
        (search["question_id"], rank_no, row["txn_id"])
        for search in wanted
        for rank_no, row in enumerate(brute_force_search(search, records), start=1)
    ]


def test_range_totals_share_threshold_indexes_and_bound_node_lookups(spark, scratch):
    ledger = make_high_volume_account(spark, 3000)
    end_dates = ("2024-01-01", "2024-06-31", "2099-01-01")
    search_bounds = [
        (date_to, min_debit)
        for date_to in end_dates
        for min_debit in (None, *map(Decimal, range(0, 400, 20)))
    ]
    search_rows = [
        {
            "question_id": question_id,
            "account_id": 1,
            "date_to": date_to,
            "min_debit": min_debit,
        }
        for question_id, (date_to, min_debit) in enumerate(search_bounds)
    ]
    searches_df = prepared(spark, search_rows)
    transactions = ledger.collect()
    totals_df = range_totals.compute_range_totals(
        searches_df, ledger, F.col("category"), scratch, rung_bits=3
    )
    expected = defaultdict(Decimal)
    for question_id, (date_to, min_debit) in enumerate(search_bounds):
        for txn in transactions:
            if str(txn.txn_date) <= date_to and txn.debit >= (min_debit or 0):
                expected[question_id, txn.category] += txn.debit
    actual = tuples(totals_df, "question_id", "group_value", "total_amount")
    assert actual == sorted((*key, amount) for key, amount in expected.items())

    ranges_df = range_totals.build_search_ranges(searches_df)
    indexes_df = scratch.stage(range_totals.build_threshold_indexes(ranges_df, 3))
    lookup_counts = dict(
        range_totals.build_node_lookups(ranges_df, indexes_df, 3)
        .groupBy("question_id")
        .count()
        .collect()
    )
    assert indexes_df.count() == 3 and max(lookup_counts.values()) == 3
    assert {
        lookup_counts[question_id]
        for question_id, (_, min_debit) in enumerate(search_bounds)
        if min_debit is None
    } == {1}


@pytest.mark.parametrize(
    "short_list, orders",
    [(5, criteria.SORT_ORDERS), (0, ("earliest", "latest", "largest"))],
)
def test_limited_search_stages_few_rows_for_high_volume_account(
    spark, scratch, short_list, orders
):
    ledger = make_high_volume_account(spark, 30_000)
    base_search = {"account_id": 1, "row_limit": 5}
    search_rows = [
        base_search | {"question_id": question_id, "sort_order": order}
        for question_id, order in enumerate(orders)
    ]
    ranked_df = ranking.rank_records(
        prepared(spark, search_rows), ledger, scratch, short_list
    )
    sort_keys = {"earliest": "txn_date", "latest": F.desc("txn_date")}
    sort_keys |= {"smallest": "debit", "largest": F.desc("debit")}
    assert tuples(ranked_df, "question_id", "rank_no", "txn_id") == [
        (question_id, rank_no, row.txn_id)
        for question_id, order in enumerate(orders)
        for rank_no, row in enumerate(
            ledger.orderBy(sort_keys[order], "txn_id").take(5), start=1
        )
    ]
    assert (
        sum(
            spark.read.parquet(f"{scratch.path}/{table_name}").count()
            for table_name in scratch.names()
        )
        < 150
    )


def test_lists_for_high_volume_accounts_match_brute_force(
    spark, awkward_dir, rules, warehouse, records, wanted, monkeypatch
):
    monkeypatch.setattr(pairing, "SMALL_ACCOUNT", 20)
    test_lists_on_any_criteria(spark, awkward_dir, rules, warehouse, records, wanted)


def test_lists_for_small_accounts_shuffle_ledger_once(
    spark, scratch, large_data_settings
):
    ledger = make_high_volume_account(spark, 2000).withColumn(
        "account_id", F.col("txn_id") % 10
    )
    limits = [3] * 10 + [None] * 10
    search_rows = [
        {"question_id": question_id, "account_id": question_id % 10, "row_limit": limit}
        for question_id, limit in enumerate(limits)
    ]
    ranked_df = ranking.rank_records(prepared(spark, search_rows), ledger, scratch)
    assert (
        count_shuffled_rows_by_column(ranked_df)["txn_id"] == 2000
        and not scratch.names()
    )
    assert ranked_df.count() == 10 * 3 + 2000


def test_totals_for_high_volume_accounts_match_brute_force(
    spark, awkward_dir, rules, warehouse, records, wanted, monkeypatch
):
    monkeypatch.setattr(pairing, "SMALL_ACCOUNT", 20)
    test_totals_by_any_field_on_any_criteria(
        spark, awkward_dir, rules, warehouse, records, wanted
    )


def test_totals_for_small_accounts_do_not_shuffle_groups(
    spark, scratch, large_data_settings
):
    ledger = make_high_volume_account(spark, 2000).withColumn(
        "account_id", F.col("txn_id") % 5
    )
    searches_df = prepared(
        spark,
        [
            {"question_id": account_id, "account_id": account_id}
            for account_id in range(5)
        ],
    )
    totals_df = range_totals.compute_range_totals(
        searches_df, ledger, F.col("category"), scratch
    )
    shuffled_row_counts = count_shuffled_rows_by_column(totals_df)
    assert (shuffled_row_counts["txn_date"], shuffled_row_counts["group_value"]) == (
        2000,
        0,
    )
    assert tuples(totals_df, "transaction_count") == [(200,)] * 10
