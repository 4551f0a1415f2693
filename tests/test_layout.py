"""Test that table layouts enable data skipping and avoid unnecessary file rewrites."""

from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from ledgermill.operators import bodies, files
from ledgermill.plans import acquire
from ledgermill.sources import layout
from ledgermill.sources.store import StoredTable
from tests.support import make_df, plan_of, sum_scan_metric, tuples


def test_account_filter_skips_most_row_groups(spark, tmp_path):
    entries_df = spark.range(200_000).selectExpr(
        "id * 7919 % 4000 * 2 AS account_id",
        "DATE'2025-04-01' + int(id % 59) AS txn_date",
        "id AS row_no",
    )
    ledger_df = layout.with_ledger_partition(entries_df)
    ledger_layout = layout.LEDGER_LAYOUT
    table = StoredTable(
        spark,
        str(tmp_path),
        ledger_df.schema,
        ledger_layout._replace(row_group_rows=1000),
    )
    table.append(ledger_df)

    # Odd ids are absent but within row group min/max ranges, so only Bloom filters rule them out.
    accounts_df = make_df(
        spark, "account_id bigint", [(2,), (4000,), *((n,) for n in range(1, 4000, 40))]
    )
    filtered_df = layout.prefilter_by_accounts(table.read(), accounts_df)
    assert sorted(filtered_df.collect()) == sorted(
        ledger_df.join(accounts_df, "account_id").collect()
    )
    assert sum_scan_metric(filtered_df, "numOutputRows") <= 10_000
    assert sum_scan_metric(filtered_df, "numPartitions") == 2
    metadata_sql = f"SELECT DISTINCT path_in_schema FROM parquet_metadata('{tmp_path}/**/*.parquet')"
    assert duckdb.sql(f"{metadata_sql} WHERE bloom_filter_length > 0").fetchall() == [
        ("account_id",)
    ]
    assert tuples(
        layout.prefilter_by_accounts(table.read(), accounts_df, max_pushed=1)
    ) == tuples(filtered_df)


def test_small_mail_batch_prunes_most_body_partitions(spark, warehouse, scratch):
    exported_df = spark.range(1200).selectExpr(
        "id % 3 AS account_id",
        "string(id) AS message_id",
        "'a' AS attachment_id",
        "array_join(transform(sequence(1, 50), n -> md5(concat(id, '/', n))), '') AS body_data",
    )
    acquire.store_new_bodies(
        exported_df.where("message_id < 1000"), warehouse, per_bucket=32
    )
    stored_df = acquire.store_new_bodies(exported_df, warehouse, per_bucket=32)
    paths = warehouse.filed_bodies.paths()
    assert acquire.store_new_bodies(exported_df, warehouse).count() == 1200
    assert warehouse.filed_bodies.paths() == paths

    batch_df = exported_df.where("message_id IN ('5', '1100')")
    outlines_df = scratch.stage(
        batch_df.withColumn("attachments", F.array("attachment_id"))
    )
    pruned_df = bodies.prune_to_messages(stored_df, outlines_df).select(
        exported_df.columns
    )
    assert sorted(pruned_df.collect()) == sorted(batch_df.collect())
    total_bytes = sum(
        file.stat().st_size for path in paths for file in Path(path).glob("*.parquet")
    )
    assert "dynamicpruning" in plan_of(pruned_df)
    assert 0 < sum_scan_metric(pruned_df, "filesSize", "filed_bodies") < total_bytes / 5
