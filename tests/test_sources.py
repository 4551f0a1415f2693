"""Test stored tables, scratch space, configuration and file formats."""

import sys
from datetime import UTC, datetime
from hashlib import sha256
from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgermill.operators.enrich import enrich
from ledgermill.sources import config
from ledgermill.sources.layout import Layout
from ledgermill.sources.scratch import Scratch, get_shared_folder
from ledgermill.sources.store import MAX_LAYERS, KeyedTable, StoredTable
from ledgermill.sources.tables import read_table
from tests.awkward_tables import DESCRIPTIONS, make_ledger_entry, write
from tests.support import assert_same_rows, make_df, tuples

SCHEMA = "id int, part string"
PARTITIONED_LAYOUT = Layout(["part"])


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path / "table"), SCHEMA, PARTITIONED_LAYOUT
    )
    stored_table.append(make_df(spark, SCHEMA, [(1, "a"), (2, "b")]))
    return stored_table


def test_append_new_skips_existing_keys(spark, table):
    table.append_new(make_df(spark, SCHEMA, [(2, "c"), (3, "a")]), ["id"])
    assert tuples(table.read()) == [(1, "a"), (2, "b"), (3, "a")]


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    spark, table
):
    snapshot_df = table.read()
    untouched_path = table.paths()[1]
    table.replace_partitions(make_df(spark, SCHEMA, []), [("a",)])
    assert table.paths() == [untouched_path]
    assert tuples(table.read()) == [(2, "b")]
    assert tuples(snapshot_df) == [(1, "a"), (2, "b")]


def test_path_count_stays_bounded_across_many_appends(spark, table):
    for row_id in range(3, 53):
        table.append(
            spark.range(1, numPartitions=1).selectExpr(f"{row_id} AS id", "'a' AS part")
        )
        assert len(table.paths()) <= MAX_LAYERS + 1
    assert tuples(table.read(), "id") == [(row_id,) for row_id in range(1, 53)]


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(table.read().selectExpr("int(1 / (id - 2)) AS id", "part"))
    reopened = StoredTable(spark, table.folder.path, SCHEMA, PARTITIONED_LAYOUT)
    reopened.replace(reopened.read().selectExpr("id + 1 AS id", "part"))
    assert tuples(table.read()) == [(2, "a"), (3, "b")]


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(TypeError, match="id must be int, is string"):
        table.append(make_df(spark, "id string, part string", [("1", "a")]))
    with pytest.raises(TypeError, match="part must be string, is missing"):
        table.append(make_df(spark, "id int", [(1,)]))


def test_upserts_keep_latest_row_and_are_compacted(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], max_layers=3)
    for batch_id in range(1, 5):
        keyed_table.upsert(
            make_df(spark, SCHEMA, [(0, str(batch_id)), (batch_id, "x")]),
            batch=str(batch_id),
        )
        assert tuples(keyed_table.read()) == [
            (0, str(batch_id)),
            *((n + 1, "x") for n in range(batch_id)),
        ]
    assert len(keyed_table.paths()) == 2
    assert keyed_table.has_batch("1") and not keyed_table.has_batch("5")


def test_json_round_trip_is_lossless(spark, warehouse):
    edge_values = {
        "debit": "9999999999999999.99",
        "credit": "-0.01",
        "loaded_at": datetime(2025, 1, 2, 3, 4, 5, 678901, UTC),
    }
    rows = [
        make_ledger_entry(n, description=text, **edge_values)
        for n, text in enumerate(DESCRIPTIONS)
    ]
    assert_same_rows(
        warehouse.export("all", make_df(spark, "ledger_entries", rows)), rows
    )


def test_scratch_uses_shared_folder_and_cleans_up_only_its_own_directory(spark):
    other_scratch = Scratch(spark)
    with Scratch(spark) as scratch:
        assert scratch.path.startswith(get_shared_folder(spark))
        assert scratch.stage(spark.range(3)).count() == 3
    assert not scratch.holds("") and other_scratch.holds("")


def test_scratch_falls_back_to_sql_warehouse_without_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    spark_conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    session = SimpleNamespace(sparkContext=context, conf=spark_conf)
    assert get_shared_folder(session) == "hdfs:///warehouse/scratch"
    spark_conf["spark.sql.warehouse.dir"] = "file:/home/me/warehouse"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    spark_conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_folder(session) == "hdfs:///shared"


def test_ledger_name_cannot_escape_warehouse_root(warehouse, rules):
    path = Path(warehouse.ingest_target(rules.settings).transactions.folder.path)
    assert "/" in rules.settings.ledger_name and path.parents[1] == Path(warehouse.root)


def test_reports_invalid_bank_layouts(spark, awkward_dir):
    problems_df = config.find_layout_problems(
        read_table(spark, awkward_dir, "bank_layouts")
    )
    assert tuples(
        problems_df.selectExpr("bank_key", "problem", "size(missing_fields)")
    ) == [
        ("EAST", "no_header", 5),
        ("SOUTH", "missing_fields", 2),
        ("WEST", "invalid_json", 5),
    ]


def test_load_routes_filters_by_bank(spark, awkward_dir):
    assert tuples(config.load_routes(spark, awkward_dir, "EAST"), "bank") == [("east",)]
    with pytest.raises(ValueError, match="nowhere"):
        config.load_routes(spark, awkward_dir, "nowhere")


def test_enrich_supports_large_keyword_lists(spark, tmp_path):
    shops = ",".join(f"shop {i}." for i in range(60_000))
    keyword_lists = {
        "GROCERY": shops,
        "RENT": "shop",
        "RECURRING_PAYMENTS": shops,
        "MY_BANKS": "north",
    }
    settings = config.load_settings(
        spark, write(tmp_path, {"app_settings": list(keyword_lists.items())})
    )
    rows = [
        make_ledger_entry(n, description=f"POS/Shop {n}.") for n in (0, 59_999, 60_000)
    ]
    enriched_df = enrich(
        make_df(spark, "ledger_entries", rows).repartition(1), settings
    )
    assert tuples(enriched_df, "txn_id", "transaction_category", "is_recurring") == [
        (0, "GROCERY", True),
        (59_999, "GROCERY", True),
        (60_000, "RENT", False),
    ]
