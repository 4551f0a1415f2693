"""Cache failed unlock attempts so that later runs can avoid rereading those files.

A retry can only succeed if the file, its owner's passwords or the reader has changed. File changes
are detected from the listed size and modification time. Passwords are never stored; changes are
detected with a salted scrypt digest. Because scrypt is deliberately slow, the accounts that fail in
a run are hashed into a bounded number of *cohorts*, with one digest covering all password lists in
a cohort. Changing any of those lists causes all of the cohort's failed files to be retried.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.text import null_to_empty
from ledgermill.operators.mail import LANDED_FILE_KEY
from ledgermill.relational import alias_columns, skew_safe_join
from ledgermill.sources.formats import StatementFormat
from ledgermill.sources.scratch import Scratch
from ledgermill.sources.warehouse import Warehouse
from ledgermill.tasks import flat_map

NUM_COHORTS = 256

_FILE_METADATA_COLUMNS = [*LANDED_FILE_KEY, "size_bytes", "modified_ns"]
# Cost parameters from the scrypt paper for interactive logins; each digest uses 16 MB of memory.
_SCRYPT_PARAMS = {"n": 1 << 14, "r": 8, "p": 1, "dklen": 16}


class FailedUnlockCache:
    """Warehouse-backed cache of failed unlocks, checked against the given passwords and reader."""

    def __init__(
        self, warehouse: Warehouse, passwords: DataFrame, file_format: StatementFormat
    ):
        self._table = warehouse.failed_unlocks
        self._passwords = passwords.select("account_id", "pdf_passwords")
        self._salt = f"{warehouse.root} {type(file_format).__name__}"

    def worth_trying(self, listing: DataFrame, scratch: Scratch) -> DataFrame:
        """Filter out files that already failed with the same metadata, passwords and reader."""
        if not self._table.paths():
            return listing
        failed = self._table.read().withColumn("cohort", F.xxhash64("tried_with"))
        unchanged = scratch.stage(
            failed.join(listing, _FILE_METADATA_COLUMNS, "left_semi")
        )
        cohort_members = skew_safe_join(
            failed, unchanged.select("cohort").distinct(), ["cohort"]
        )
        digests = scratch.stage(self._digests(cohort_members))
        known_failures = skew_safe_join(
            unchanged, digests, digests.columns, "left_semi"
        )
        return scratch.stage(
            listing.join(known_failures, list(LANDED_FILE_KEY), "left_anti")
        )

    def record(self, listing: DataFrame, scratch: Scratch) -> None:
        """Record these files as failed, using the metadata listed before they were read."""
        failed = scratch.stage(listing.select(_FILE_METADATA_COLUMNS))
        if not failed.isEmpty():
            cohort_members = failed.withColumn(
                "cohort", F.pmod(F.xxhash64("account_id"), F.lit(NUM_COHORTS))
            )
            digests = scratch.stage(self._digests(cohort_members))
            self._table.upsert(cohort_members.join(F.broadcast(digests), "cohort"))

    def _digests(self, cohort_members: DataFrame) -> DataFrame:
        """Compute one password digest per ``cohort``.

        The rows are small but slow to hash, so they are repartitioned across all cores.
        """
        accounts = cohort_members.select("cohort", "account_id").distinct()
        password_lists = accounts.join(self._passwords, "account_id", "left")
        list_hash = F.xxhash64(
            "account_id", null_to_empty(F.col("pdf_passwords"))
        ).cast("decimal(38,0)")
        aggs = alias_columns(
            first_owner=F.min("account_id"), lists=F.sum(list_hash).cast("string")
        )
        checksums = password_lists.groupBy("cohort").agg(*aggs)
        repartitioned = checksums.repartition(
            cohort_members.sparkSession.sparkContext.defaultParallelism
        )
        return flat_map(
            repartitioned,
            partial(_hash_password_lists, self._salt),
            "cohort bigint, tried_with binary",
        )


def _hash_password_lists(
    salt: str, cohort: int, first_owner: int, lists: str
) -> Iterator[tuple]:
    cohort_salt = f"{salt} {first_owner}".encode()
    yield cohort, hashlib.scrypt(lists.encode(), salt=cohort_salt, **_SCRYPT_PARAMS)
