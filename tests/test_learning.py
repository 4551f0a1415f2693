"""Test approximate aggregates against exact values and evaluate the ML jobs."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgermill.models import categories, segments
from ledgermill.plans import learning
from ledgermill.queries import learning as learning_queries
from ledgermill.queries.catalog import build_sql
from ledgermill.queries.merchants import approx_distinct_merchants
from ledgermill.queries.summaries import approx_debit_quantiles
from tests.awkward_tables import make_ledger_entry
from tests.support import (
    iter_executed_plan_nodes,
    make_df,
    collect_rows,
    run_sql,
    read_table_rows,
    tuples,
)

CUTOFF = date(2025, 7, 1)


@pytest.fixture(params=["awkward_dir", "shared_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_debits_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, "ledger_entries"):
        if row["debit"] > 0:
            groups[row["txn_date"].year, row["category"]].append(row["debit"])
    for year, category, count, *estimates in approx_debit_quantiles(
        spark, data_dir
    ).collect():
        debits = sorted(groups.pop((year, category)))
        assert count == len(debits)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank for rank, debit in enumerate(debits, start=1) if debit == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )
    assert not groups


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    pairs_by_period = defaultdict(list)
    for txn in run_sql(build_sql("merchant_transactions"), data_dir):
        for period in (f"{txn['txn_date']:%Y-%m}", f"{txn['txn_date']:%Y}", "all"):
            pairs_by_period[period].append((txn["merchant_name"], txn["account_id"]))
    for period, count, *estimates in approx_distinct_merchants(
        spark, data_dir
    ).collect():
        pairs = pairs_by_period.pop(period)
        exact = [len(set(values)) for values in (*zip(*pairs), pairs)]
        assert count == len(pairs) and estimates == pytest.approx(
            exact, rel=0.05, abs=2
        )
    assert not pairs_by_period


def test_suggestions_outperform_majority_class_baseline(spark, shared_dir):
    ledger = read_table_rows(shared_dir, "ledger_entries")
    train_counts = Counter(
        row["category"] for row in ledger if row["txn_date"] < CUTOFF
    )
    del train_counts["OTHER"]
    suggestions = collect_rows(learning_queries.suggest_categories(spark, shared_dir))
    assert len(suggestions) == len(ledger) - train_counts.total()
    assert all(row["suggested_category"] in train_counts for row in suggestions)
    labeled = pd.DataFrame(suggestions).query("stored_category != 'OTHER'")
    is_error = labeled.suggested_category != labeled.stored_category
    assert (
        is_error.sum()
        <= 0.15
        * (labeled.stored_category != max(train_counts, key=train_counts.get)).sum()
    )
    assert labeled.confidence.between(0, 1).all()
    assert labeled.confidence[is_error].mean() < labeled.confidence[~is_error].mean()


def test_saved_model_scores_unseen_text_without_label_leakage(spark, warehouse):
    rows = [
        make_ledger_entry(n, description=f"UPI/{n}/FRESH MART", category="GROCERY")
        for n in range(3)
    ]
    rows += [
        make_ledger_entry(n, description=f"UPI/{n}/SÜSS", category="RENT")
        for n in (3, 4)
    ]
    rows += [
        make_ledger_entry(n, "2025-07-01", description="süß", category="SALARY")
        for n in range(5, 15)
    ]
    learning.suggest_categories(
        make_df(spark, "ledger_entries", rows), CUTOFF, warehouse
    )
    new_rows = [
        make_ledger_entry(n, description=text)
        for n, text in enumerate(("", "never seen", "9 süß"))
    ]
    model = warehouse.category_model.read()
    suggestions_df = categories.suggest(
        make_df(spark, "ledger_entries", new_rows), model
    )
    suggested = [
        category
        for _, category in tuples(suggestions_df, "txn_id", "suggested_category")
    ]
    assert suggested == ["GROCERY", "GROCERY", "RENT"]
    accuracy_df = warehouse.result("suggestion_accuracy")
    assert tuples(accuracy_df) == [("SALARY", 10, 0, 0), (None, 10, 0, 0)]


def test_forecasts_outperform_last_month_and_zero_baselines(spark, shared_dir):
    actual_spend, active_months = Counter(), set()
    for row in read_table_rows(shared_dir, "ledger_entries"):
        account_month = (row["account_id"], f"{row['txn_date']:%Y-%m}")
        active_months.add(account_month)
        actual_spend[*account_month, row["category"]] += max(float(row["debit"]), 0)
    errors = np.zeros(3)
    for row in learning_queries.forecast_monthly_spend(spark, shared_dir).collect():
        if (account_month := (row.account_id, row.month_year)) in active_months:
            predictions = np.array([row.forecast_spend, float(row.last_month_spend), 0])
            errors += abs(predictions - actual_spend[*account_month, row.category])
    assert 0 < errors[0] <= 0.95 * min(errors[1:])


def test_forecasts_require_three_months_of_history_and_avoid_lookahead(
    spark, warehouse
):
    rows = [
        make_ledger_entry(1, "2024-12-01", 10, category="RENT"),
        make_ledger_entry(2, "2025-03-01", 30, category="RENT"),
        make_ledger_entry(3, "2025-03-02", -30, category="RENT"),
        make_ledger_entry(4, "2025-06-30", 0, 99, category="SALARY"),
        make_ledger_entry(5, "2025-07-01", 500, category="RENT"),
        make_ledger_entry(6, "2025-06-01", 10, account_id=2),
    ]
    forecasts_df = learning.forecast_spend(
        make_df(spark, "ledger_entries", rows), CUTOFF, warehouse
    )
    assert tuples(forecasts_df) == [
        (1, "RENT", f"2025-0{month}", 3, 0, 10) for month in (7, 8, 9)
    ]
    errors_df = warehouse.result("forecast_error").where("category IS NULL")
    assert tuples(
        errors_df, "forecast_count", "forecast_error", "last_month_error"
    ) == [(1, 490, 500)]


def test_segments_have_low_inertia_and_exact_centroid_distances(spark, data_dir):
    ledger = pd.DataFrame(read_table_rows(data_dir, "ledger_entries")).astype(
        {"debit": float}
    )
    category_spend = ledger.query("debit > 0").pivot_table(
        "debit", "account_id", "category", "sum", 0
    )
    profiles = category_spend.div(category_spend.sum(axis=1), axis=0)
    result = pd.DataFrame(
        collect_rows(learning_queries.segment_accounts(spark, data_dir))
    )
    result = result.set_index("account_id").sort_index()
    assert list(result.index) == list(profiles.index) and set(result.segment_no) <= set(
        range(5)
    )
    centroids = profiles.groupby(result.segment_no).mean()
    assigned_dist = np.linalg.norm(
        profiles.values - centroids.loc[result.segment_no].values, axis=1
    )
    nearest_dist = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert list(result.centre_distance) == pytest.approx(assigned_dist, abs=1e-9)
    assert (assigned_dist <= nearest_dist + 1e-9).mean() >= 0.95
    assert (assigned_dist**2).sum() <= 0.65 * (
        (profiles - profiles.mean()).values ** 2
    ).sum()


def test_identical_profiles_share_a_segment(spark, scratch):
    rows = [make_ledger_entry(n, debit=n, account_id=n) for n in (1, 2, 3)]
    segmentation = segments.segment_accounts(
        make_df(spark, "ledger_entries", rows), scratch
    )
    assert (
        tuples(segmentation.accounts, "segment_no", "centre_distance") == [(0, 0)] * 3
    )
    assert tuples(segmentation.segments) == [(0, "OTHER", 3, 1)]


@pytest.mark.parametrize("dimensions", [2, 1 << 16])
def test_centroid_distances_are_exact_with_high_cardinality_categories(
    spark, scratch, dimensions
):
    rows = [
        make_ledger_entry(n, debit=1 + n % 5, account_id=n % 12, category=f"C{n}")
        for n in range(1100)
    ]
    ledger_df = make_df(spark, "ledger_entries", rows)
    segmentation = segments.segment_accounts(
        ledger_df, scratch, starts=1, dimensions=dimensions
    )
    result = (
        pd.DataFrame(collect_rows(segmentation.accounts))
        .set_index("account_id")
        .sort_index()
    )
    debits = pd.DataFrame(rows).astype({"debit": float})
    category_spend = debits.pivot_table("debit", "account_id", "category", "sum", 0)
    profiles = category_spend.div(category_spend.sum(axis=1), axis=0)
    residuals = profiles - profiles.groupby(result.segment_no).transform("mean")
    assert list(result.centre_distance) == pytest.approx(
        np.linalg.norm(residuals, axis=1), abs=1e-9
    )
    assert segmentation.segments.count() == 1100


def test_scoring_avoids_sorting_frequent_features_and_scales_partitions(
    spark, scratch, monkeypatch
):
    monkeypatch.setattr(categories, "ROWS_PER_TASK", 10, raising=False)
    train_rows = [make_ledger_entry(1, description="A B C D", category="RENT")]
    train_rows += [make_ledger_entry(2, description="E F G H", category="GROCERY")]
    model = scratch.stage(
        categories.train(make_df(spark, "ledger_entries", train_rows))
    )
    unique_token = F.translate(
        F.col("txn_id").cast("string"), "0123456789", "QRSTUVWXYZ"
    )
    base_df = spark.range(500).selectExpr("id AS txn_id", "'OTHER' AS category")
    input_df = base_df.withColumn(
        "description", F.concat(F.lit("A B C D E F G H "), unique_token)
    )
    suggestions_df = categories.suggest(input_df, model)
    nodes_by_name = defaultdict(list)
    for node in iter_executed_plan_nodes(suggestions_df):
        nodes_by_name[node.nodeName()].append(node)
    assert tuples(suggestions_df, "suggested_category") == [("RENT",)] * 500
    assert max(exchange.numPartitions() for exchange in nodes_by_name["Exchange"]) >= 50

    def count_output_rows(node):
        if node.metrics().contains("numOutputRows"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            count_output_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    assert max(map(count_output_rows, nodes_by_name["Sort"])) <= 500
