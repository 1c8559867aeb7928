"""Output tables backed by Parquet folders or any store with a Spark connector.

Each write has a name, such as a delivery or micro-batch ID. Parquet stores use it as an idempotency
key, which makes reruns and replays safe. A write that includes an input fingerprint is rejected if
its name was already used for different input. Stored files are never overwritten or deleted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple, Protocol
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull, lit, xxhash64

from delaylab.functions.columns import quoted_column, sum_or_zero
from delaylab.operators.latest import get_latest_per_key
from delaylab.sources.filesystem import Folder
from delaylab.workspace import collect_aggregates

REVISION = "revision"
# Compact a keyed table into a snapshot once it has this many active revisions.
MOST_LIVE_REVISIONS = 100


class WriteConflictError(ValueError):
    """Raised when a write name is reused with different input."""


def compute_fingerprint(df: DataFrame) -> str:
    """Compute an order-independent fingerprint from the row count and the sum of row hashes."""
    columns = [quoted_column(name) for name in df.columns]
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(28)")
    totals = collect_aggregates(df, n_rows=count("*"), hash_sum=sum_or_zero(row_hash))
    return f"{totals.n_rows}-{int(totals.hash_sum) % 2**64:016x}"


class Store(Protocol):
    """An append-only table or document collection."""

    format: str
    """The Spark data source format."""

    id_column: str | None
    """The key column used to identify existing rows, if the store requires one."""

    def append(
        self, df: DataFrame, name: str | None = None, fingerprint: str = ""
    ) -> bool:
        """Append the rows and return True, or return False if ``name`` is already committed."""

    def read(self) -> DataFrame:
        """Read all stored rows."""


class FolderStore:
    """An append-only Parquet table with one subfolder per write, all sharing the same schema.

    Each write is staged in a hidden folder and committed by renaming it, so readers never see
    partial output. Like a streaming checkpoint, this requires a file system with atomic renames.
    """

    format = "parquet"
    id_column = None

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._folder = Folder(spark, self.path)

    def is_empty(self) -> bool:
        """Return True if no writes have been committed."""
        return not self._folder.children()

    def has(self, name: str) -> bool:
        """Return whether the named write has been committed."""
        return self._folder.contains(f"part-{_sanitise_write_name(name)}")

    def append(
        self, df: DataFrame, name: str | None = None, fingerprint: str = ""
    ) -> bool:
        """Append the rows and return True, or return False if ``name`` is already committed."""
        name = name or uuid4().hex
        written = self.append_then(
            df, name, partial(_write_fingerprint, self.spark, fingerprint)
        )
        if not written:
            _check_fingerprint(
                self.spark,
                fingerprint,
                f"{self.path}/part-{_sanitise_write_name(name)}",
            )
        return written

    def append_then(
        self, df: DataFrame, name: str, finish: Callable[[str], None]
    ) -> bool:
        """Append the rows, calling ``finish`` with the staging path before committing."""
        if self.has(name):
            return False
        _write_atomically(df, self.path, f"part-{_sanitise_write_name(name)}", finish)
        return True

    def read(self, name: str | None = None) -> DataFrame:
        """Read the rows of the named write, or all rows if no name is given."""
        path = f"{self.path}/part-{_sanitise_write_name(name)}" if name else self.path
        return self.spark.read.parquet(path, recursiveFileLookup=True)


@dataclass(frozen=True)
class ConnectorStore:
    """A table accessed through a Spark connector, configured by format name and options.

    Connectors ignore write names. Writes are idempotent only if the store upserts by
    ``id_column``; otherwise delivery is at-least-once.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    id_column: str | None = None

    def append(
        self, df: DataFrame, name: str | None = None, fingerprint: str = ""
    ) -> bool:
        """Append the rows using the connector's batch writer."""
        df.write.format(self.format).options(**self.options).mode("append").save()
        return True

    def read(self) -> DataFrame:
        """Read all stored rows, dropping ``id_column`` if it is set."""
        df = self.spark.read.format(self.format).options(**self.options).load()
        return df.drop(self.id_column) if self.id_column else df


def open_mongo_collection(spark: SparkSession, uri: str) -> ConnectorStore:
    """Open the MongoDB collection at ``mongodb://host/database.collection``.

    Requires version 10 or later of the MongoDB Spark connector on the classpath.
    """
    options = {
        "connection.uri": uri,
        "operationType": "replace",
        "upsertDocument": "true",
    }
    return ConnectorStore(spark, "mongodb", options, id_column="_id")


class _Revision(NamedTuple):
    number: int
    kind: str
    name: str

    @classmethod
    def of_folder(cls, folder: str) -> "_Revision":
        number, kind, name = folder.split("-", 2)
        return cls(int(number), kind, name)

    @property
    def folder(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.name}"


class KeyedStore:
    """A single-writer, merge-on-read Parquet table with one current row per key.

    An upsert writes only its input rows as a numbered revision, so its cost is independent of table
    size. Reads return the latest row per key from the last snapshot onwards. Data files of older
    revisions may be expired, but their folders must remain as the record of committed writes.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self._folder = Folder(spark, self.path)

    def revision_of(self, name: str) -> int | None:
        """Return the revision number of the named write, or None if it is not committed."""
        numbers_by_name = {
            revision.name: revision.number for revision in self._revisions()
        }
        return numbers_by_name.get(_sanitise_write_name(name))

    def snapshot(self, df: DataFrame, name: str) -> bool:
        """Replace the table contents with ``df``, unless ``name`` is already committed."""
        return self._write(df, "snapshot", name, self._revisions())

    def upsert(self, df: DataFrame, name: str, fingerprint: str = "") -> bool:
        """Upsert one row per key, unless ``name`` is already committed."""
        revisions = self._revisions()
        written = self._write(df, "upsert", name, revisions, fingerprint)
        if len(_get_active_revisions(revisions)) + written >= MOST_LIVE_REVISIONS:
            self.compact()
        return written

    def compact(self) -> None:
        """Compact the active revisions into one snapshot so that reads avoid a shuffle."""
        df = self.read(with_revision=True)
        name = f"compaction-{uuid4().hex}"
        self._write(df, "snapshot", name, self._revisions(), renumber=False)

    def read(self, with_revision: bool = False) -> DataFrame:
        """Return the latest row for each key, optionally including the ``revision`` column."""
        paths = [
            f"{self.path}/{revision.folder}"
            for revision in _get_active_revisions(self._revisions())
        ]
        if not paths:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        df = self.spark.read.parquet(paths[0])
        if len(paths) > 1:
            # Deduplicate only the updates; the base revision, usually the largest, is anti-joined.
            updates = self.spark.read.parquet(*paths[1:])
            unchanged = df.join(
                updates, [df[k].eqNullSafe(updates[k]) for k in self.keys], "left_anti"
            )
            latest_updates = (
                get_latest_per_key(updates, self.keys, [REVISION])
                if len(paths) > 2
                else updates
            )
            df = unchanged.unionByName(latest_updates)
        return df if with_revision else df.drop(REVISION)

    def _revisions(self) -> list[_Revision]:
        return [_Revision.of_folder(folder) for folder in self._folder.children()]

    def _write(
        self,
        df: DataFrame,
        kind: str,
        name: str,
        revisions: Sequence[_Revision],
        fingerprint: str = "",
        renumber: bool = True,
    ) -> bool:
        new_revision = _Revision(
            revisions[-1].number + 1 if revisions else 0,
            kind,
            _sanitise_write_name(name),
        )
        for existing in revisions:
            if existing.name == new_revision.name:
                _check_fingerprint(
                    self.spark, fingerprint, f"{self.path}/{existing.folder}"
                )
                return False
        if renumber:
            df = df.withColumn(REVISION, lit(new_revision.number))
        write_marker = partial(_write_fingerprint, self.spark, fingerprint)
        _write_atomically(df, self.path, new_revision.folder, write_marker)
        return True


def _get_active_revisions(revisions: Sequence[_Revision]) -> list[_Revision]:
    snapshot_number = max(
        (r.number for r in revisions if r.kind == "snapshot"), default=0
    )
    return [revision for revision in revisions if revision.number >= snapshot_number]


def _write_atomically(
    df: DataFrame, parent: str, folder: str, finish: Callable[[str], None]
) -> None:
    staging_folder = f"_writing-{uuid4().hex}"
    df.write.parquet(f"{parent}/{staging_folder}")
    finish(f"{parent}/{staging_folder}")
    Folder(df.sparkSession, parent).rename(staging_folder, folder)


def _write_fingerprint(spark: SparkSession, fingerprint: str, path: str) -> None:
    if fingerprint:
        Folder(spark, path).create(f"_input-{fingerprint}")


def _check_fingerprint(spark: SparkSession, fingerprint: str, path: str) -> None:
    if fingerprint and not Folder(spark, path).contains(f"_input-{fingerprint}"):
        raise WriteConflictError(
            f"{path} was written from other input; name this delivery differently"
        )


def _sanitise_write_name(name: str) -> str:
    """Encode a write name as a folder name, escaping path separators and glob characters."""
    return quote(name, safe="").replace("%", "+")
