"""Test how much ledger data is shuffled and written when answering a batch of questions.

The questions and transactions in this module are synthetic.
"""

from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from ledgermill.operators import criteria, pairing
from ledgermill.plans import searches
from tests.awkward_tables import make_ledger_entry
from tests.support import make_df, tuples

QUESTION_SCHEMA = "question_id bigint, account_id bigint, question string"


@pytest.fixture
def year(spark):
    """Return a one-account ledger with ten grocery and ten rent payments per month of 2024."""
    payment_types = (
        ("GROCERY", "UPI/P2M/1/FRESH MART/pay/NORTH BANK"),
        ("RENT", "FLAT RENT"),
    )
    rows = [
        make_ledger_entry(
            txn_id, f"2024-{month:02}-{day:02}", 2, category=category, description=text
        )
        for txn_id, (month, day, (category, text)) in enumerate(
            product(range(1, 13), range(1, 11), payment_types)
        )
    ]
    # Pre-partition so that, like a large ledger, it needs no repartitioning to use all cores.
    parallelism = spark.sparkContext.defaultParallelism
    return (
        make_df(spark, "ledger_entries", rows)
        .repartition(parallelism)
        .localCheckpoint()
    )


def test_rows_are_shuffled_only_for_their_accounts_question_type(
    spark, rules, warehouse, count_shuffled
):
    ledger_df = (
        make_df(
            spark, "ledger_entries", [make_ledger_entry(0, debit=2, category="RENT")]
        )
        .withColumn("txn_id", F.expr("explode(sequence(1L, 900L))"))
        .withColumn("account_id", F.col("txn_id") % 3)
    )
    rows = [
        (1, 1, "list rent in April 2025, the 2 largest"),
        (2, 2, "total rent in April 2025"),
    ]
    questions_df = make_df(
        spark, "question_id bigint, account_id bigint, question string", rows
    )
    # Pre-partition so that, like a large ledger, it needs no repartitioning to use all cores.
    partitioned_df = ledger_df.repartition(
        spark.sparkContext.defaultParallelism
    ).localCheckpoint()
    with count_shuffled() as shuffle_counts:
        answers_df = searches.answer_questions(
            questions_df, partitioned_df, rules.settings, warehouse
        )
    assert tuples(answers_df, "question_id", "total_amount") == [(1, 4), (2, 600)]
    assert shuffle_counts["debit"] == 600


def test_only_requested_dates_and_categories_are_shuffled_or_written(
    spark, year, rules, warehouse, written, count_shuffled
):
    rows = [
        (1, 1, "list grocery in April 2024"),
        (2, 1, "Add up anything in June 2024"),
    ]
    with count_shuffled() as shuffle_counts:
        questions_df = make_df(spark, QUESTION_SCHEMA, rows)
        answers_df = searches.answer_questions(
            questions_df, year, rules.settings, warehouse
        )
    assert tuples(answers_df, "question_id", "total_amount") == [(1, 20), (2, 40)]
    listings = tuples(
        warehouse.result("question_listings"), "payment_method", "recipient_name"
    )
    assert listings == [("UPI", "Fresh Mart")] * 10
    # April's groceries are listed and totalled; June's rows are only totalled.
    assert shuffle_counts["debit"] == 10 + 10 + 20
    # Only listed rows shuffle their description: once for ranking and once to assemble the result.
    assert shuffle_counts["description"] == 10 + 10
    assert all("question_id" in table.columns for table in written)


def test_text_derived_fields_are_computed_only_for_prefiltered_rows(
    spark, year, rules, scratch
):
    schema = (
        "question_id bigint, account_id bigint, date_from string, payment_method string"
    )
    validated_df = criteria.validate_searches(
        make_df(spark, schema, [(1, 1, "2024-12-01", "UPI")])
    )
    totals_df = searches._SearchRun(
        validated_df, year, rules.settings, scratch
    ).totals()
    assert tuples(totals_df, "transaction_count") == [(10,)]
    assert [
        spark.read.parquet(f"{scratch.path}/{name}").count() for name in scratch.names()
    ] == [20]


def test_description_is_nullified_unless_a_search_uses_it(spark, year):
    schema = """question_id bigint, account_id bigint, date_from string, date_to string,
        keyword string, description string, group_field string"""
    rows = [
        (1, 1, None, None, None, None, "category"),
        (2, 1, "2024-03-01", "2024-03-31", "mart", None, None),
        (3, 1, "2024-04-01", "2024-04-30", None, "flat rent", None),
        (4, 1, "2024-05-01", "2024-05-31", None, None, "description"),
    ]
    searches_df = criteria.prepare_searches(
        criteria.validate_searches(make_df(spark, schema, rows))
    ).searches
    description_searches_df = criteria.filter_searches_using_field(
        "description", searches_df
    )
    assert tuples(description_searches_df, "question_id") == [(2,), (3,), (4,)]
    nullified_df = pairing.nullify_unneeded_field(
        criteria.explode_day_ranges(description_searches_df), year, "description"
    )
    expected_description = F.when(
        F.month("txn_date").between(3, 5), F.col("description")
    )
    assert tuples(nullified_df) == tuples(
        year.withColumn("description", expected_description)
    )


@pytest.mark.parametrize("slots", [1, 3, 1009])
def test_prefilter_keeps_all_matching_rows_despite_slot_collisions(spark, slots):
    days = (None, date(2024, 1, 31), date(2024, 6, 30), date(2025, 1, 1))
    ledger_rows = list(
        product((None, -7, 0, 3, 4, 2**62), days, (None, "", "Rent", "CAFÉ"))
    )
    filters = [
        (-7, None, None, None),
        (0, 20240601, 20240631, None),
        (0, 20250101, None, "café"),
        (3, None, 20240131, "RENT"),
        (2**62, 20240131, 20240630, ""),
        (None, None, None, None),
    ]
    expected = {
        (account, day, category)
        for (account, day, category), (
            filter_account,
            first_day,
            last_day,
            filter_category,
        ) in product(ledger_rows, filters)
        if account is not None
        and account == filter_account
        and day
        and (first_day or 0)
        <= int(f"{day:%Y%m%d}")
        <= (last_day or pairing.MAX_DAY_NUMBER)
        and (
            filter_category is None
            or category is not None
            and category.upper() == filter_category.upper()
        )
    }
    schema = "account_id bigint, first_day int, last_day int, wanted_category string"
    ledger_df = make_df(
        spark, "account_id bigint, txn_date date, category string", ledger_rows
    )
    actual = tuples(
        pairing.prefilter_rows(make_df(spark, schema, filters), ledger_df, slots)
    )
    assert expected <= set(actual) and len(actual) == len(set(actual))
    assert slots < len(filters) or set(actual) == expected
