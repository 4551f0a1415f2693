"""Versioned Parquet tables with atomic commits.

Spark's ``overwrite`` mode deletes the old files before the new ones are committed, and cannot read
from the table it is writing. Here each write goes to a new ``version=N`` directory and commits by
saving a manifest of the directories that make up the table. A job that fails before the commit
leaves the table unchanged. Files are never deleted. Concurrent writers are not supported.
"""

import json
import logging
import re
from collections.abc import Collection, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgermill.relational import (
    first_per_key,
    find_new_rows,
    skew_safe_join,
    union_by_name,
)
from ledgermill.sources.folders import Folder
from ledgermill.sources.layout import Layout, Partition

_log = logging.getLogger(__name__)

MAX_LAYERS = 16

_VERSION_COLUMN = "version"
_MANIFEST_FILE = "_contents.json"


class _Manifest(NamedTuple):
    folders: list[str]
    batches: list[str]
    layout: dict


class StoredTable:
    """A Parquet table with a declared schema and layout."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        layout: Layout = Layout(),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.layout = layout
        self._seen_version = 0

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open an existing table, using the schema and layout recorded in its manifest."""
        metadata = cls(spark, path, StructType())._contents().layout
        if not metadata:
            raise FileNotFoundError(f"Nothing has been published at {path}")
        schema = StructType.fromJson(metadata["schema"])
        return cls(spark, path, schema, Layout(*metadata["arrangement"]))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self._contents().folders).select(*self.schema.names)

    def paths(self) -> list[str]:
        """Return the current snapshot's data directories. Any others belong to older versions."""
        return [f"{self.folder.path}/{name}" for name in self._contents().folders]

    def has_batch(self, batch: str) -> bool:
        """Return whether a write with this batch ID has been committed."""
        return batch in self._contents().batches

    def append(self, df: DataFrame, is_dealt: bool = False) -> None:
        """Append rows. Once enough writes accumulate, the latest are compacted into this commit."""
        df = self._conform(df)
        folders = self._contents().folders
        if to_compact := _select_writes_to_compact(folders):
            df = union_by_name(df, self._scan(to_compact))
        kept = [name for name in folders if name not in to_compact]
        self._publish(df if is_dealt and not to_compact else self.layout.deal(df), kept)

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table, making reruns idempotent.

        Usually no keys overlap. Checking that on the key columns first avoids shuffling full rows.
        """
        existing = self.read()
        if self.paths() and not existing.join(df, list(key), "left_semi").isEmpty():
            df = find_new_rows(existing, df, key)
        self.append(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._publish(self.layout.deal(df), kept=[])

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Drop the given partitions and append ``df`` in a single commit."""
        dropped_suffixes = tuple(map(self.layout.folder_of, partitions))
        kept = [
            name
            for name in self._contents().folders
            if not name.endswith(dropped_suffixes)
        ]
        self._publish(self.layout.deal(df), kept)

    def compact(self) -> None:
        """Compact many small writes by rewriting the table as a single version."""
        self.replace(self.read())

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add(_VERSION_COLUMN, "long")
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).options(basePath=self.folder.path)
        return reader.parquet(*(f"{self.folder.path}/{name}" for name in folders))

    def _publish(
        self, df: DataFrame, kept: list[str], batch: str | None = None
    ) -> None:
        df = self._conform(df)
        old_manifest = self._contents()
        version_dir = f"{_VERSION_COLUMN}={self._last_version() + 1}"
        new_manifest = _Manifest(
            folders=kept + self.layout.write(df, self.folder, version_dir),
            batches=(
                old_manifest.batches
                if batch is None
                else [*old_manifest.batches, batch]
            ),
            layout={"arrangement": self.layout, "schema": self.schema.jsonValue()},
        )
        self.folder.write_text(
            f"{version_dir}/{_MANIFEST_FILE}", json.dumps(new_manifest._asdict())
        )
        _log.info("Published %s/%s", self.folder.path, version_dir)

    def _conform(self, df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        for column in self.schema:
            expected = column.dataType.simpleString()
            if dtypes.get(column.name) != expected:
                actual = dtypes.get(column.name, "missing")
                raise TypeError(
                    f"{self.folder.path}: {column.name} must be {expected}, is {actual}"
                )
        return df.select(*self.schema.names)

    def _last_version(self) -> int:
        """Return the highest version number, including uncommitted versions.

        The directory is listed only once, because streaming jobs accumulate many versions.
        """
        if not self._seen_version:
            name_parts = (name.partition("=") for name in self.folder.names())
            versions = (
                int(number)
                for prefix, _, number in name_parts
                if prefix == _VERSION_COLUMN
            )
            self._seen_version = max(versions, default=0)
        while self.folder.holds(f"{_VERSION_COLUMN}={self._seen_version + 1}"):
            self._seen_version += 1
        return self._seen_version

    def _contents(self) -> _Manifest:
        for version in range(self._last_version(), 0, -1):
            manifest_path = f"{_VERSION_COLUMN}={version}/{_MANIFEST_FILE}"
            if self.folder.holds(manifest_path):
                return _Manifest(**json.loads(self.folder.read_text(manifest_path)))
        return _Manifest([], [], {})


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, designed for frequent small upserts.

    An upsert writes only the changed rows, and readers take the latest row for each key. The table
    is compacted once ``max_layers`` writes have accumulated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        max_layers: int = MAX_LAYERS,
    ):
        super().__init__(spark, path, schema)
        self.key = key
        self._max_layers = max_layers

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to keys that match ``only``.

        ``only`` contains some or all of the key columns. It is applied before deduplicating across
        versions, so a small batch does not shuffle the whole table.
        """
        folders = self._contents().folders
        df = self._scan(folders)
        if only is not None:
            df = skew_safe_join(df, only.distinct(), only.columns, "left_semi")
        if len(folders) > 1:
            df = first_per_key(df, self.key, [F.desc(_VERSION_COLUMN)])
        return df.select(*self.schema.names)

    def upsert(self, df: DataFrame, batch: str | None = None) -> None:
        """Upsert rows, which must be unique by key. Any batch ID is recorded in the same commit."""
        self._publish(df, self._contents().folders, batch)
        if len(self._contents().folders) >= self._max_layers:
            self.compact()


def _select_writes_to_compact(folders: list[str]) -> list[str]:
    """Select the directories to compact, or none if there are fewer than ``MAX_LAYERS`` versions.

    Compaction starts at the first version that contains no more appends than all later versions
    combined, so a large old version is not rewritten until as many appends have followed it.
    """
    version_by_folder = {
        name: int(re.match(rf"{_VERSION_COLUMN}=(\d+)", name)[1]) for name in folders
    }
    versions = sorted(set(version_by_folder.values()))
    if len(versions) < MAX_LAYERS:
        return []
    candidates = (
        curr
        for prev, curr in pairwise([0, *versions])
        if curr - prev <= versions[-1] - curr
    )
    start_version = next(candidates, versions[-2])
    return [name for name in folders if version_by_folder[name] >= start_version]
