"""Detect new statements using keyed state instead of reading the ledger's logs.

Spark's state store holds one entry per statement seen by the stream. That state is authoritative
only if no other job writes to the ledger and no batch is partially committed, so the stream records
each ledger version that its state *covers*. When it starts on an uncovered version, it bootstraps
the state by streaming the ledger's statement keys once as *seed* rows. A batch that finds an
uncovered version or contains a known statement falls back to reading the logs, like a batch job.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgermill.keys import STATEMENT_KEY
from ledgermill.sources.folders import Folder
from ledgermill.sources.store import StoredTable
from ledgermill.streaming.inbox import read_parquet_stream

_FILE_COLUMNS = (*STATEMENT_KEY, "file_id", "file_bytes")
_SEED_SCHEMA = "account_id bigint, document_id string"
_FLAGGED_SCHEMA = f"{_SEED_SCHEMA}, file_id bigint, file_bytes binary, is_seed boolean, is_known boolean"


class KnownStatements:
    """Per-stream tracker of the statements in ``index_table``, stored with the checkpoint."""

    def __init__(self, index_table: StoredTable, checkpoint_path: str):
        self._notes = index_table
        self._folder = Folder(index_table.spark, checkpoint_path)
        self._folder.create("seeds")
        self._seeded_version = self._version()
        if not self._is_covered(self._seeded_version):
            seeds_df = index_table.read().select(*STATEMENT_KEY).distinct()
            seeds_df.write.parquet(f"{checkpoint_path}/seeds/{uuid.uuid4().hex}")

    def flag(self, files_df: DataFrame) -> DataFrame:
        """Union files with seed rows, setting ``is_known`` on seeds and on keys seen earlier."""
        seeds_df = read_parquet_stream(
            self._notes.spark, f"{self._folder.path}/seeds", _SEED_SCHEMA
        )
        padded_seeds_df = seeds_df.select(
            *STATEMENT_KEY, F.lit(0), F.lit(b""), F.lit(True)
        )
        combined_df = files_df.select(
            *_FILE_COLUMNS, F.lit(False).alias("is_seed")
        ).union(padded_seeds_df)
        return combined_df.groupBy(*STATEMENT_KEY).applyInPandasWithState(
            _update_statement_state,
            _FLAGGED_SCHEMA,
            "deliveries bigint",
            "append",
            GroupStateTimeout.NoTimeout,
        )

    def are_new(self, flagged_df: DataFrame, batch_id: int) -> bool:
        """Return True only if it is certain that no data is stored for this batch's statements."""
        version = self._version()
        if not self._is_covered(version):
            return False
        is_replay = version and self._folder.read_text(f"covered/{version}") == str(
            batch_id
        )
        return not is_replay and flagged_df.where("is_known").isEmpty()

    @contextmanager
    def storing(self, batch_id: int) -> Iterator[None]:
        """Wrap a batch's writes and mark the new version as covered if the previous one was."""
        old_version = self._version()
        yield
        was_covered = old_version == self._seeded_version or self._is_covered(
            old_version
        )
        if was_covered and not self._is_covered(new_version := self._version()):
            self._folder.write_text(f"covered/{new_version}", str(batch_id))

    def _version(self) -> str:
        """Return the directory name of the latest write, or an empty string if there is none."""
        return posixpath.basename("".join(self._notes.paths()[-1:]))

    def _is_covered(self, version: str) -> bool:
        return not version or self._folder.holds(f"covered/{version}")


def _update_statement_state(
    _: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    (previous_count,) = state.getOption or (0,)
    seen_count = previous_count
    for part in parts:
        seen_count += len(part)
        part["is_known"] = part["is_seed"].to_numpy() | (previous_count > 0)
        yield part
    state.update((seen_count,))
