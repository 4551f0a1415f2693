"""List, read and write statement files in per-account drop folders.

Spark's ``binaryFile`` source skips empty files and names that start with ``_`` or ``.``, and cannot
open names with a colon. All of these occur in user files, so tasks list and read the folders
directly through PyArrow file systems.
"""

import time
import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermill.functions import file_names
from ledgermill.relational import repartition_by_weight
from ledgermill.sources.folders import resolve_task_file_system
from ledgermill.tasks import FILES_PER_BATCH, flat_map

NUM_SHARDS = 1024
BYTES_PER_TASK = 128 << 20
# Estimated cost of opening a file, as an equivalent number of bytes read.
FILE_OPEN_COST_BYTES = 64 << 10

_FILE_NAME_SCHEMA = "account_id bigint, file_name string"
_LISTING_SCHEMA = f"{_FILE_NAME_SCHEMA}, modified_ns bigint, size_bytes bigint"
# Resolution of mtime in seconds, for file systems with and without sub-second timestamps.
_FINE_TICK, _COARSE_TICK = 0.02, 2.0


class DropFolders:
    """Drop folders at ``<root>/shard=<n>/account_id=<id>``, sharded to keep each listing small.

    If ``owner`` is set, the root itself is the drop folder for that single account.
    """

    def __init__(
        self, root: str, owner: int | None = None, task_bytes: int = BYTES_PER_TASK
    ):
        self._system, self._root = resolve_task_file_system(str(root))
        self._owner, self._task_bytes = owner, task_bytes

    def folder_of(self, account_id: int) -> str:
        """Return the path of an account's drop folder."""
        if self._owner is not None:
            return self._root
        return f"{self._root}/shard={account_id % NUM_SHARDS}/account_id={account_id}"

    def own(self, df: DataFrame) -> DataFrame:
        """Filter to the ``owner`` account, or return all rows if no owner is set."""
        return (
            df if self._owner is None else df.where(F.col("account_id") == self._owner)
        )

    def names(self, spark: SparkSession) -> DataFrame:
        """List files as ``account_id, file_name, modified_ns, size_bytes`` without opening them."""
        return flat_map(
            spark.range(NUM_SHARDS if self._owner is None else 1),
            self._list,
            _LISTING_SCHEMA,
        )

    def statements(self, listing: DataFrame) -> DataFrame:
        """Read listed files with the statement extension, adding ``file_bytes`` and ``document_id``.

        The listing is repartitioned by file size, so the task count scales with total bytes and a
        large account is spread across tasks. Files deleted since the listing are skipped.
        """
        file_name = F.col("file_name")
        key_cols = ["account_id", "file_name", "modified_ns"]
        statement_files = listing.where(file_names.is_statement_file(file_name))
        reordered = statement_files.select(
            *key_cols, *statement_files.drop(*key_cols).columns
        )
        read_cost = F.col("size_bytes") + FILE_OPEN_COST_BYTES
        repartitioned = repartition_by_weight(
            reordered, key_cols, read_cost, self._task_bytes
        )
        schema = f"{reordered.schema.toDDL()}, file_bytes binary"
        files = flat_map(repartitioned, self._read, schema, FILES_PER_BATCH)
        return files.withColumn("document_id", file_names.strip_extension(file_name))

    def save(self, files: DataFrame) -> int:
        """Write each row's bytes to its account's folder and return the number of new files.

        Invalid file names are skipped and existing files are never overwritten. Each file is written
        to a temporary path and then renamed, so failed tasks can be retried safely.
        """
        valid_files = self.own(files).where(
            file_names.is_valid_file_name(F.col("file_name"))
        )
        contents = valid_files.select("account_id", "file_name", "file_bytes")
        return flat_map(contents, self._write, _FILE_NAME_SCHEMA).count()

    def _list(self, shard: int) -> Iterator[tuple]:
        for account_id in self._accounts(shard):
            for entry in self._entries(self.folder_of(account_id)):
                if entry.is_file:
                    yield account_id, entry.base_name, entry.mtime_ns, entry.size

    def _accounts(self, shard: int) -> list[int]:
        if self._owner is not None:
            return [self._owner]
        names = (
            entry.base_name for entry in self._entries(f"{self._root}/shard={shard}")
        )
        return [
            int(name.partition("=")[2])
            for name in names
            if name.startswith("account_id=")
        ]

    def _entries(self, folder: str) -> list[fs.FileInfo]:
        return self._system.get_file_info(fs.FileSelector(folder, allow_not_found=True))

    def _read(
        self, account_id: int, file_name: str, modified_ns: int, *extra_values
    ) -> Iterator[tuple]:
        _wait_for_mtime_tick(modified_ns)
        try:
            stream = self._system.open_input_file(
                f"{self.folder_of(account_id)}/{file_name}"
            )
        except FileNotFoundError:
            return
        with stream:
            yield account_id, file_name, modified_ns, *extra_values, stream.read()

    def _write(
        self, account_id: int, file_name: str, content: bytes
    ) -> Iterator[tuple]:
        folder = self.folder_of(account_id)
        temp_path = f"{folder}/{uuid.uuid4().hex}.draft"
        path = f"{folder}/{file_name}"
        if self._system.get_file_info(path).type != fs.FileType.NotFound:
            return
        self._system.create_dir(folder)
        with self._system.open_output_stream(temp_path) as stream:
            stream.write(content)
        self._system.move(temp_path, path)
        yield account_id, file_name


def _wait_for_mtime_tick(modified_ns: int) -> None:
    """Wait until a recent mtime is one tick old, so any write after the read gets a newer mtime."""
    resolution = _FINE_TICK if modified_ns % 10**9 else _COARSE_TICK
    if (
        0
        < (wait_seconds := modified_ns / 1e9 + resolution - time.time())
        <= 2 * resolution
    ):
        time.sleep(wait_seconds)
