"""How stored rows are arranged, so that reads and rewrites touch only what concerns them.

A ledger has a folder for each month and *bucket* of accounts; a change rewrites only its folders.
Within a folder, each file holds one range of accounts, in order. Parquet's statistics, page indexes
and Bloom filters then let a search for a few accounts pass over nearly all row groups.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions import dates
from ledgermill.functions.text import collection_literal
from ledgermill.keys import ACCOUNT_KEY, MESSAGE_KEY
from ledgermill.relational import prefilter_by_keys
from ledgermill.sources.folders import Folder

BUCKET_COLUMN = "account_bucket"
BODY_BUCKET_COLUMN = "body_bucket"
NUM_BUCKETS = 64
# With many more, nearly every Bloom filter would take one of them for present.
MAX_PUSHDOWN_ACCOUNTS = 256

# 2**12 neighbouring accounts share a bucket, so a small book is not cut into tiny files.
_RUN_BITS = 12

Partition = tuple


class Layout(NamedTuple):
    """A folder for each value of ``partition_by``; in it, rows in the order of ``cluster_by``."""

    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    row_group_rows: int = 100_000

    def deal(self, rows: DataFrame) -> DataFrame:
        """Gather the rows into few files per folder, yet split a large folder or account."""
        if self.cluster_by:
            return rows.repartitionByRange(*self.partition_by, *self.cluster_by)
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def write(self, dealt: DataFrame, parent: Folder, name: str) -> list[str]:
        """Write dealt rows to a new folder of ``parent``, and list the innermost folders made."""
        options = {}
        if self.cluster_by:
            dealt = dealt.sortWithinPartitions(*self.partition_by, *self.cluster_by)
            options = self._index_options(self.cluster_by[0])
        writer = dealt.write.options(**options).partitionBy(*self.partition_by)
        writer.parquet(f"{parent.path}/{name}", compression="zstd")
        folders = [name]
        for column in self.partition_by:
            inner = ((outer, own) for outer in folders for own in parent.names(outer))
            folders = [
                f"{outer}/{own}" for outer, own in inner if own.startswith(f"{column}=")
            ]
        return folders

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """The partitions that these rows belong to; there are no more than a table has folders."""
        return list(
            map(tuple, rows.select(*self.partition_by).dropna().distinct().collect())
        )

    def is_in(self, partitions: Collection[Partition]) -> Column:
        """A condition on the partition columns alone, so that no other folder is read."""
        names = collection_literal(
            ["/".join(map(str, partition)) for partition in partitions]
        )
        return F.array_contains(names, F.concat_ws("/", *self.partition_by))

    def folder_of(self, partition: Partition) -> str:
        """How the path of a partition's folder ends."""
        return "".join(
            f"/{name}={value}" for name, value in zip(self.partition_by, partition)
        )

    def _index_options(self, key: str) -> dict[str, object]:
        return {
            "parquet.block.size": 16 << 20,
            "parquet.block.row.count.limit": self.row_group_rows,
            "parquet.page.row.count.limit": 4096,
            # Parquet leaves out the Bloom filter of a column that has a dictionary.
            f"parquet.enable.dictionary#{key}": False,
            f"parquet.bloom.filter.enabled#{key}": True,
            f"parquet.bloom.filter.expected.ndv#{key}": self.row_group_rows // 4,
        }


LEDGER_LAYOUT = Layout(
    ("month_year", BUCKET_COLUMN), ("account_id", "txn_date", "row_no")
)
REJECTS_LAYOUT = Layout((BUCKET_COLUMN,))
BODIES_LAYOUT = Layout((BODY_BUCKET_COLUMN,), MESSAGE_KEY)


def with_bucket(rows: DataFrame) -> DataFrame:
    """Add the bucket of each row's account."""
    bucket = F.pmod(F.shiftright("account_id", _RUN_BITS), F.lit(NUM_BUCKETS))
    return rows.withColumn(BUCKET_COLUMN, bucket.cast("int"))


def with_ledger_partition(lines: DataFrame) -> DataFrame:
    """Add the month and the bucket that say where a ledger line is stored."""
    return with_bucket(lines).withColumn("month_year", dates.month_label("txn_date"))


def prefilter_by_accounts(
    rows: DataFrame, wanted: DataFrame, max_pushed: int = MAX_PUSHDOWN_ACCOUNTS
) -> DataFrame:
    """Spare a later join the rows of accounts that are not wanted.

    Up to ``max_pushed`` accounts become a condition of the scan, which skips other buckets and row
    groups. With more, ``prefilter`` takes over. Either way the later join decides the result.
    """
    ids = [
        row[0]
        for row in wanted.select(*ACCOUNT_KEY).dropna().distinct().take(max_pushed + 1)
    ]
    if len(ids) > max_pushed:
        return prefilter_by_keys(rows, wanted, ACCOUNT_KEY)
    if BUCKET_COLUMN in rows.columns:
        rows = rows.where(
            F.col(BUCKET_COLUMN).isin({(own >> _RUN_BITS) % NUM_BUCKETS for own in ids})
        )
    return rows.where(
        f"account_id IN ({', '.join(f'{own:d}L' for own in ids) or 'NULL'})"
    )
