"""Test scalability optimizations: compare results with brute force and inspect physical plans."""

import random
import re
import statistics
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from ledgermill.operators import (
    enrich,
    files,
    mail,
    market,
    requests,
    search,
    summaries,
    trends,
)
from ledgermill.operators.components import with_components
from ledgermill.operators.medians import aggregate_with_medians
from ledgermill.plans import maintenance, outputs, searches
from ledgermill.queries.catalog import get_all_queries, build_sql
from ledgermill.relational import (
    find_new_rows,
    prefilter_by_keys,
    split_by_bloom_filter,
    sparse_join,
    skew_safe_join,
)
from ledgermill.sources.config import load_routes
from ledgermill.sources.folders import Folder
from ledgermill.sources.scratch import get_shared_folder
from ledgermill.sources.store import KeyedTable
from ledgermill.sources.tables import read_ledger, read_mail, read_table
from tests.awkward_tables import make_ledger_entry, write
from tests.brute_force import find_connected_components, route_statement_mail
from tests.support import (
    assert_same_rows,
    make_df,
    plan_of,
    run_sql,
    count_shuffled_rows_by_column,
    read_table_rows,
    tuples,
)


def get_planned_shuffles(dfs):
    """Yield the partitioning and output columns of each planned shuffle as strings."""
    stack = [df._jdf.queryExecution().executedPlan() for df in dfs]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        if node.nodeName() == "Exchange":
            yield node.outputPartitioning().toString(), node.output().mkString(" ")
        stack += map(node.children().apply, range(node.children().size()))


@pytest.mark.parametrize("max_list_rows", [0, 3, 10_000])
def test_medians_are_exact_with_list_histogram_and_mixed_strategies(
    spark, scratch, max_list_rows
):
    rng, groups = random.Random(3), defaultdict(list)
    for key in range(120):
        centre = rng.choice((0, 0, 10**5, -(10**9), 10**18 - 10**4))
        spread = rng.choice((1, 3, 9999))
        for _ in range(rng.choice((1, 2, 3, 4, 41, 200))):
            groups[key].append(
                Decimal(centre + rng.randrange(-spread, spread)).scaleb(-2)
            )
    rows = [(key, amount) for key, amounts in groups.items() for amount in amounts]
    df = make_df(spark, "key int, amount decimal(18,2)", rows)
    count_expr = F.count("*").alias("n")
    result_df = aggregate_with_medians(
        df, ["key"], ["amount"], [count_expr], scratch, None, max_list_rows
    )
    expected = [
        (key, len(amounts), statistics.median(amounts))
        for key, amounts in groups.items()
    ]
    assert tuples(result_df) == expected


@pytest.mark.parametrize("links_per_task", [0, 400])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, scratch, links_per_task
):
    rng = random.Random(4)
    edges = list(pairwise(rng.sample(range(600), 600)))
    edges += [(600, leaf) for leaf in range(600, 800)]
    edges += [(rng.randrange(800, 1200), rng.randrange(800, 1200)) for _ in range(220)]
    edges_df = make_df(spark, "node long, neighbour long", edges)
    components = defaultdict(set)
    components_df = with_components(
        spark.range(1200), "id", edges_df, scratch, links_per_task
    )
    for node, component in components_df.collect():
        components[component].add(node)
    assert set(map(frozenset, components.values())) == set(
        find_connected_components(range(1200), edges).values()
    )


def test_long_merchant_aliases_match_at_any_edit_position(spark, scratch):
    rng, canonical_names = random.Random(5), {}
    for length, position in product((511, 512, 513, 1025), (0, 510, 511, 512, 1024)):
        base = "".join(rng.choices("abé", k=length))
        prefix, suffix = base[:position], base[position:]
        variants = {
            f"{prefix}X{suffix}",
            f"{prefix}Y{suffix[1:]}",
            prefix + suffix[1:],
        } - {base}
        canonical_names |= {
            base: base,
            f"ZZ{base}Z": f"ZZ{base}Z",
            rng.choice(sorted(variants)): base,
        }
    rows = [
        (name, Decimal(1)) for name in (*canonical_names, *canonical_names.values())
    ]
    transactions_df = make_df(spark, "merchant_name string, debit decimal(18,2)", rows)
    aliases_df = market.group_merchant_aliases(transactions_df, scratch)
    assert (
        dict(tuples(aliases_df, "merchant_name", "canonical_name")) == canonical_names
    )


def test_aggregate_requests_are_exact_with_many_min_debit_thresholds(
    spark, awkward_dir, warehouse
):
    common_fields = {"account_id": 1, "request_kind": "aggregate"}
    rows = [
        common_fields | {"request_id": n, "criteria": {"min_debit": Decimal(n)}}
        for n in range(200)
    ]
    requests_df = make_df(spark, "search_requests", rows)
    assert_same_rows(
        searches.answer_requests(
            requests_df, "aggregate", read_ledger(spark, awkward_dir), warehouse
        ),
        run_sql(
            build_sql("run_aggregate_requests"),
            awkward_dir,
            search_requests=requests_df.toArrow(),
        ),
    )


def test_skew_safe_join_splits_hot_key_when_joining_to_own_aggregate(
    spark, large_data_settings
):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 999) AS key", "hash(id)"
    )
    joined_df = skew_safe_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_prefilter_broadcasts_keys_only_up_to_max_keys(spark):
    df, keys_df = spark.range(100), spark.range(10)
    assert prefilter_by_keys(df, keys_df, ["id"], max_keys=10).count() == 10
    assert prefilter_by_keys(df, keys_df, ["id"], max_keys=9) is df


def test_small_batch_does_not_shuffle_stored_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    batch_df = spark.range(99, 101)
    table.upsert(spark.range(100))
    new_rows_df = find_new_rows(table.read(), batch_df, ["id"])
    assert "Exchange hashpartitioning" not in plan_of(new_rows_df) and tuples(
        new_rows_df
    ) == [(100,)]
    table.upsert(spark.range(100))
    matched_df = table.read(only=batch_df)
    pre_shuffle_plan = plan_of(matched_df).partition("Exchange hashpartitioning")[2]
    assert "BroadcastHashJoin" in pre_shuffle_plan and tuples(matched_df) == [(99,)]


@pytest.mark.parametrize(
    "max_broadcast_bytes, join", [(10**8, "BroadcastHash"), (9, "SortMerge")]
)
def test_route_join_strategy_follows_broadcast_threshold(
    spark, awkward_dir, tmp_path, large_data_settings, max_broadcast_bytes, join
):
    # These addresses are synthetic test data.
    extra_routes = [
        (f"bank{n}", "flat", f"post@bank{n}.example", None) for n in range(60_000)
    ]
    existing_routes = [
        tuple(row.values()) for row in read_table_rows(awkward_dir, "mail_routes")
    ]
    data_dir = write(tmp_path, {"mail_routes": extra_routes + existing_routes})
    routes = load_routes(spark, data_dir, max_broadcast_bytes=max_broadcast_bytes)
    routed_df = mail.route_messages(read_mail(spark, awkward_dir), routes).drop(
        "file_name"
    )
    assert_same_rows(routed_df, route_statement_mail(awkward_dir))
    assert set(re.findall(r"(\w+)Join ", plan_of(routed_df))) == {join}


def test_range_search_prunes_partitions_and_columns(spark, awkward_dir, warehouse):
    maintenance.import_entries(read_ledger(spark, awkward_dir), warehouse)
    result_df = search.find_in_range(
        warehouse.entries.read(), "2025-04-01", "2025-04-31"
    )
    plan = plan_of(result_df.select("debit"))
    assert "PartitionFilters: [isnotnull(month_year" in plan
    assert "GreaterThanOrEqual(txn_date,2025-04-01)" in plan
    assert "ReadSchema: struct<txn_date:date,debit:decimal(18,2)>" in plan


@pytest.mark.parametrize(
    "bound",
    [
        "2025-04-01",
        "2025-03-99",
        "2025-04-00",
        "2025-00-77",
        "2024-13-00",
        "0000-05-05",
    ],
)
def test_pushed_down_date_bounds_match_string_comparison(spark, awkward_dir, bound):
    txn_dates = [
        str(row["txn_date"]) for row in read_table_rows(awkward_dir, "ledger_entries")
    ]
    ledger_df = read_ledger(spark, awkward_dir)
    assert search.find_in_range(ledger_df, bound).count() == sum(
        day >= bound for day in txn_dates
    )
    assert search.find_in_range(ledger_df, None, bound).count() == sum(
        day <= bound for day in txn_dates
    )


def test_enrichment_has_no_shuffle_or_python_udf(spark, awkward_dir, rules):
    plan = plan_of(enrich.enrich(read_ledger(spark, awkward_dir), rules.settings))
    assert "Exchange" not in plan and "Python" not in plan


def test_trends_scan_ledger_once_without_joins(spark, awkward_dir):
    plan = plan_of(
        trends.select_top_categories(
            trends.build_category_series(read_ledger(spark, awkward_dir))
        )
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        2,
        0,
    )


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir):
    plan = plan_of(summaries.top_expenses(read_ledger(spark, awkward_dir)))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_report_scans_ledger_four_times_and_cleans_up_scratch(
    spark, awkward_dir, rules, warehouse, written
):
    shared_folder = Folder(spark, get_shared_folder(spark))
    ledger_df = read_ledger(spark, awkward_dir)
    names_before = shared_folder.names()
    outputs.write_reports(
        ledger_df, rules.settings, warehouse, datetime(2025, 7, 1), "2025-01-01"
    )
    # Only ledger scans have the date filter, so it distinguishes them from other scans.
    plans = "\n".join(map(plan_of, written))
    assert len(re.findall(r"FileScan .*DataFilters: .*txn_date.*Format:", plans)) == 4
    assert shared_folder.names() == names_before


def test_top_merchant_months_scans_ledger_and_splits_descriptions_once(
    spark, awkward_dir
):
    plan = plan_of(get_all_queries()["top_merchant_months"](spark, awkward_dir))
    assert (plan.count("FileScan"), plan.count("split(_text")) == (1, 1)


def test_month_filter_is_pushed_down_as_date_bounds(spark, awkward_dir):
    ledger_df = read_ledger(spark, awkward_dir).withColumns(enrich.calendar_columns())
    plan = plan_of(search.find_equal(ledger_df, {"month_year": "2025-04"}))
    assert (
        "GreaterThanOrEqual(txn_date,2025-04-01), LessThanOrEqual(txn_date,2025-0"
        in plan
    )


def test_skewed_account_requests_are_spread_across_partitions(
    spark, large_data_settings
):
    rows = [{"request_id": request_id, "account_id": 1} for request_id in range(2000)]
    requests_df = make_df(spark, "search_requests", rows)
    single_entry_df = make_df(spark, "ledger_entries", [make_ledger_entry(0)])
    ledger_df = single_entry_df.withColumn(
        "txn_id", F.expr("explode(sequence(1L, 16000L))")
    )
    partition_sizes_df = (
        requests.find_results(requests_df, ledger_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    counts = [count for _, count in partition_sizes_df.collect()]
    assert sum(counts) == 2000 * 16_000 and max(counts) < sum(counts) / 3


def test_search_shuffles_only_requested_accounts_once(spark, large_data_settings):
    rows = [
        {"request_id": request_id, "account_id": request_id % 5}
        for request_id in range(10)
    ]
    ledger_df = (
        make_df(spark, "ledger_entries", [make_ledger_entry(0)])
        .withColumn("txn_id", F.expr("explode(sequence(1L, 4000L))"))
        .withColumn("account_id", F.expr("IF(txn_id <= 3000, 0, 1 + txn_id % 10)"))
    )
    result_df = requests.find_results(
        make_df(spark, "search_requests", rows), ledger_df
    )
    assert count_shuffled_rows_by_column(result_df)["txn_id"] == 3400
    assert result_df.count() == 2 * 3400


@pytest.mark.parametrize("words, most_candidates", [(1, 9000), (256, 1000)])
def test_bloom_filter_split_has_no_lost_rows_or_false_negatives(
    spark, words, most_candidates
):
    keys_df = spark.range(0, 9000, 10).selectExpr("int(id) AS id")
    candidates, non_candidates = map(
        tuples, split_by_bloom_filter(spark.range(9000), keys_df, ["id"], words)
    )
    assert sorted(candidates + non_candidates) == tuples(spark.range(9000))
    assert (
        set(tuples(keys_df)) <= set(candidates) and len(candidates) <= most_candidates
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join_with_null_and_duplicate_keys(spark, how):
    df = make_df(spark, "key int, own int", [(1, 1), (1, 1), (2, 2), (None, 3)])
    lookup_df = make_df(
        spark, "key int, other int", [(1, 4), (1, 5), (3, 6), (None, 7)]
    )
    assert tuples(sparse_join(df, lookup_df, ["key"], how)) == tuples(
        df.join(lookup_df, "key", how)
    )
