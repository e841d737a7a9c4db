"""Merge-on-read Parquet tables whose upsert cost scales with batch size rather than table size."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.expressions import quote, quote_all
from tickloom.functions.frames import select_columns, create_local_df, with_columns
from tickloom.sources import files
from tickloom.sources.ranges import id_range_predicate

STORED = "_stored"
MIN_COMPACTION_SEGMENTS = 4

_COMMIT, _REPLACES = "_commit", "_replaces"


class _Segment(NamedTuple):
    """An immutable data directory with a partition for inserted rows, one for updated rows, or both."""

    name: str
    parts: list[str]
    size: int


class _Manifest(NamedTuple):
    """The table's schema, key and segments as of a commit."""

    commit: int
    schema: str
    key: list[str]
    segments: list[_Segment]


def _manifest_path(table_path: str, commit: int) -> str:
    return f"{table_path}/_manifests/{commit:012d}.json"


def _latest_manifest(spark: SparkSession, table_path: str) -> _Manifest | None:
    """Find the latest manifest, if any, by exponential search. Commits are numbered consecutively from 1."""
    latest_commit, step = 0, 1
    while step:
        found = files.exists(spark, _manifest_path(table_path, latest_commit + step))
        latest_commit, step = (
            (latest_commit + step, 2 * step) if found else (latest_commit, step // 2)
        )
    if not latest_commit:
        return None
    manifest = _Manifest(
        **json.loads(files.read_text(spark, _manifest_path(table_path, latest_commit)))
    )
    return manifest._replace(
        segments=[_Segment(*segment) for segment in manifest.segments]
    )


def is_keyed_table(spark: SparkSession, path: str) -> bool:
    return not files.is_file(spark, path) and files.exists(
        spark, _manifest_path(path, 1)
    )


class KeyedTable:
    """A merge-on-read table with one row per key. Upserts append only inserted and updated rows.

    Each write creates a segment and then commits a manifest that references it, so writes are atomic for readers
    and restarted writers. Reads filter out rows superseded by a later commit. Recent segments are compacted once
    their total size reaches that of the preceding segment, which keeps write amplification logarithmic.

    The first key column must be an integer. On a key conflict, the higher `version` wins and ties go to the
    update, which makes upserts idempotent. Files are sorted by `layout`, which defaults to the key. Concurrent
    writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        version: Sequence[str] = (),
        layout: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.version = list(version)
        self._manifest = _latest_manifest(spark, self.path)
        self.key = self._manifest.key if self._manifest else list(key)
        self._layout = [quote(name) for name in layout or self.key]
        self._written: dict[str, files.TemporaryFolder] = {}

    @property
    def exists(self) -> bool:
        return self._manifest is not None

    def read(self) -> DataFrame:
        """Return the current snapshot. Filters on the result are pushed down to the Parquet scan."""
        if not self.exists:
            raise ValueError(f"{self.path} holds no table yet")
        return self._resolve(self._manifest.segments).drop(_COMMIT, _REPLACES)

    def create(self, df: DataFrame) -> None:
        """Create the table from `df` without a shuffle. Keys must be unique."""
        if self.exists:
            raise ValueError(f"{self.path} already holds a table")
        segments = self._write(with_columns(df, {_COMMIT: "1L", _REPLACES: "false"}))
        self._publish(_Manifest(1, df.schema.toNullable().toDDL(), self.key, segments))

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or replace rows. `updates_df` must have unique keys and is read twice; missing columns become null."""
        if self.exists:
            self.append(
                self.look_up(updates_df, self.version).filter(
                    self.supersedes(or_ties=True)
                )
            )
        else:
            self.create(updates_df)

    def look_up(self, updates_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Left join on the key to add a `STORED` struct with the existing row's `columns`, or null if unmatched."""
        candidates_df = self.read().filter(id_range_predicate(updates_df, self.key[0]))
        fields = quote_all(dict.fromkeys([*self.key, *columns]))
        return updates_df.join(
            select_columns(candidates_df, self.key, **{STORED: f"struct({fields})"}),
            self.key,
            "left",
        )

    def supersedes(self, or_ties: bool = False) -> str:
        """Return a SQL predicate for `look_up` rows with a new key or higher version. `STORED` must include the version."""
        if not self.version:
            return "true" if or_ties else f"{STORED} IS NULL"
        stored_version = ", ".join(f"{STORED}.{quote(name)}" for name in self.version)
        return f"{STORED} IS NULL OR struct({quote_all(self.version)}) {'>=' if or_ties else '>'} struct({stored_version})"

    def append(self, df: DataFrame, replaces: str = f"{STORED} IS NOT NULL") -> None:
        """Append rows without checking versions. The `replaces` predicate must be true for rows with an existing key."""
        manifest = self._manifest
        tagged_df = with_columns(
            df, {_COMMIT: f"{manifest.commit + 1}L", _REPLACES: replaces}
        )
        empty_df = self._scan([])
        if new_segments := self._write(
            select_columns(
                empty_df.unionByName(tagged_df, allowMissingColumns=True),
                empty_df.columns,
            )
        ):
            self._publish(
                manifest._replace(
                    commit=manifest.commit + 1,
                    segments=manifest.segments + new_segments,
                )
            )
            self._merge_recent()

    def unused_folders(self) -> list[str]:
        """Return the paths of unreferenced segments. They are safe to delete while no job is using the table."""
        active_names = {segment.name for segment in self._manifest.segments}
        names = files.list_subfolders(self.spark, f"{self.path}/segments")
        return [
            f"{self.path}/segments/{name}" for name in names if name not in active_names
        ]

    def _merge_recent(self) -> None:
        manifest = self._manifest
        sizes = [segment.size for segment in manifest.segments]
        for start in range(len(sizes) - MIN_COMPACTION_SEGMENTS + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                # Delete segments replaced by this writer's previous compaction, retained until now for in-flight readers.
                for name in self._written.keys() - {
                    segment.name for segment in manifest.segments
                }:
                    self._written.pop(name).remove()
                merged_df = self._resolve(manifest.segments[start:]).repartitionByRange(
                    *self._layout
                )
                compacted = self._write(
                    merged_df
                    if start
                    else with_columns(merged_df, {_REPLACES: "false"})
                )
                self._publish(
                    manifest._replace(
                        commit=manifest.commit + 1,
                        segments=manifest.segments[:start] + compacted,
                    )
                )
                return

    def _resolve(self, segments: Sequence[_Segment]) -> DataFrame:
        paths = [
            f"{self.path}/segments/{segment.name}/{part}"
            for segment in segments
            for part in segment.parts
        ]
        df = self._scan(paths)
        update_paths = [path for path in paths if path.endswith("replacing")]
        if not update_paths:
            return df
        aliases = {f"_key_{index}": quote(name) for index, name in enumerate(self.key)}
        updated_keys_df = select_columns(
            self._scan(update_paths), [], _later=_COMMIT, **aliases
        )
        key_condition = " AND ".join(
            f"{name} = {alias}" for alias, name in aliases.items()
        )
        return df.join(
            updated_keys_df,
            F.expr(f"{key_condition} AND {_COMMIT} < _later"),
            "left_anti",
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self._manifest.schema}, {_COMMIT} bigint, {_REPLACES} boolean"
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def _write(self, df: DataFrame) -> list[_Segment]:
        """Write a segment and return it in a list, which is empty if there are no rows. Clean up on failure."""
        segment_dir = files.TemporaryFolder(self.spark, f"{self.path}/segments", "rows")
        partitions = []
        tagged_df = df.selectExpr(
            "*", f"IF({_REPLACES}, 'replacing', 'added') AS _part"
        )
        sorted_df = tagged_df.sortWithinPartitions("_part", *self._layout)
        try:
            sorted_df.write.mode("append").partitionBy("_part").parquet(
                segment_dir.path
            )
            partitions = files.list_subfolders(self.spark, segment_dir.path)
        finally:
            if not partitions:
                segment_dir.remove()
        if not partitions:
            return []
        name = segment_dir.path.rpartition("/")[2]
        self._written[name] = segment_dir
        return [
            _Segment(name, partitions, files.total_bytes(self.spark, segment_dir.path))
        ]

    def _publish(self, manifest: _Manifest) -> None:
        """Commit a new manifest. On failure, delete the uncommitted segment written for it."""
        path = _manifest_path(self.path, manifest.commit)
        try:
            files.write_text_atomically(
                self.spark, path, json.dumps(manifest._asdict())
            )
        except Exception:
            latest_manifest = _latest_manifest(self.spark, self.path)
            for segment in manifest.segments[-1:]:
                if not latest_manifest or segment not in latest_manifest.segments:
                    self._written.pop(segment.name).remove()
            raise
        self._manifest = manifest
