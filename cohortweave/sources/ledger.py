"""A commit log and a keyed table built on it. Uncommitted output is never read."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortweave import filesystem
from cohortweave.errors import MissingInputError
from cohortweave.operators.ordering import keep_last


@dataclass(frozen=True)
class CommitLog:
    """Small JSON commit records in ``<folder>/_ledger``, each written only after its work has completed."""

    spark: SparkSession
    folder: str

    def path(self, name: str = "") -> str:
        """Return the path of a commit record."""
        return f"{self.folder}/_ledger/{name}"

    def names(self) -> list[str]:
        """Return the sorted names of all commit records."""
        return filesystem.list_names(self.spark, self.path())

    def __contains__(self, name: str) -> bool:
        return filesystem.exists(self.spark, self.path(name))

    def facts(self, name: str) -> dict[str, Any]:
        """Read the metadata stored in a commit record."""
        return filesystem.read_json(self.spark, self.path(name))

    def record(self, name: str, metadata: Mapping[str, Any] | None = None) -> None:
        """Write a commit record atomically."""
        temp_path = self.path(f".{uuid.uuid4().hex}")
        filesystem.write_json(self.spark, temp_path, dict(metadata or {}))
        filesystem.rename(self.spark, temp_path, self.path(name))


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read Parquet table with one current row per key.

    An upsert writes only the changed rows as a new version, and readers select the latest row per key. Every
    ``compact_every`` versions the table is compacted into a full snapshot, which bounds the read cost. Live versions
    are immutable, so an interrupted upsert leaves the table unchanged.

    Versions superseded by a compaction are retained for active readers until the next compaction, which deletes them
    and their commit records if this instance wrote them. A long-running stream therefore retains a bounded number of
    versions; see also :meth:`superseded`.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    compact_every: int = 16

    @property
    def _ledger(self) -> CommitLog:
        return CommitLog(self.spark, self.folder)

    @cached_property
    def _own(self) -> filesystem.OwnedPaths:
        return filesystem.OwnedPaths(self.spark)

    def _state(self) -> dict[str, list[int]]:
        """Return the live ``versions``, starting at the last full snapshot, and those that snapshot ``replaced``."""
        commits = self._ledger.names()
        return {
            "versions": [],
            "replaced": [],
            **(self._ledger.facts(commits[-1]) if commits else {}),
        }

    def _files_of(self, version: int) -> list[str]:
        folder = self._path(version)
        return [
            folder,
            filesystem.ownership_marker_path(self.spark, folder),
            self._ledger.path(f"{version:012d}"),
        ]

    def _path(self, version: int) -> str:
        return f"{self.folder}/table_version={version}"

    def _all_rows(self, versions: Sequence[int]) -> DataFrame:
        return self.spark.read.option("basePath", self.folder).parquet(
            *map(self._path, versions)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name != "table_version"]
        return keep_last(df, self.keys, ["table_version"]).select(*columns)

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return bool(self._ledger.names())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        versions = self._state()["versions"]
        if not versions:
            raise MissingInputError(f"nothing has been stored in {self.folder}")
        df = self._all_rows(versions)
        return self._newest(df) if len(versions) > 1 else df.drop("table_version")

    def superseded(self) -> list[str]:
        """List obsolete version directories that were not deleted because an earlier run wrote them."""
        retained = {
            version for versions in self._state().values() for version in versions
        }
        return [
            self._path(version)
            for version in map(int, self._ledger.names())
            if version not in retained
        ]

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert ``changes``, which must have one row per key. Matching rows are replaced in full.

        Replaying a committed ``version`` is a no-op, so this can be used as an idempotent ``foreachBatch`` sink.
        """
        state = self._state()
        live, replaced, expired = state["versions"], state["replaced"], []
        latest = live[-1] if live else -1
        version = latest + 1 if version is None else version
        if version <= latest:
            # A stateful stream saves its state as a batch is consumed, so a replayed batch must still be evaluated.
            changes.write.format("noop").mode("append").save()
            return
        if len(live) >= self.compact_every:
            changes = self._newest(
                self._all_rows(live).unionByName(
                    changes.withColumn("table_version", lit(version))
                )
            )
            live, replaced, expired = [], live, replaced
        with ExitStack() as stack:
            for path in self._files_of(version):
                stack.enter_context(self._own.making(path))
            changes.write.parquet(
                filesystem.claim_output_dir(self.spark, self._path(version)),
                mode="overwrite",
            )
            self._ledger.record(
                f"{version:012d}", {"versions": [*live, version], "replaced": replaced}
            )
        for path in (
            path
            for expired_version in expired
            for path in self._files_of(expired_version)
        ):
            self._own.discard(path)
