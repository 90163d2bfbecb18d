"""Parquet tables with support for keyed merges (upserts), which plain Parquet directories lack.

Spark writes each change to a new directory, called a part. A journal record then commits the list of parts that make
up the table, along with the writer's progress. Readers therefore see either the old version or the new one, and
progress markers are committed atomically with their rows.

A copy-on-write merge rewrites only the files that contain a replaced key, so reads remain a plain scan. Frequently
merged tables can defer the rewrite (merge-on-read). Readers then filter out the replaced rows: by the pending keys
while those are few enough to broadcast, and by row position after that. In both cases, reads never shuffle the table.
"""

import posixpath
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import parameterized_literal
from tallyhouse.operators.merge import MAX_BROADCAST_KEYS, KeyLookup
from tallyhouse.schemas import require_columns
from tallyhouse.storage.files import Journal, list_names, qualify_path
from tallyhouse.storage.places import (
    IS_MASKED,
    MASKS_SCHEMA,
    POSITION_COLUMNS,
    get_masked_positions,
    build_masks,
    unmasked,
    with_row_positions,
)

# Compaction thresholds: above MAX_PARTS the smallest parts are compacted, above MAX_PENDING_PARTS all pending parts.
MAX_PARTS = 16
MAX_PENDING_PARTS = 4

# A part is compacted only once the smaller parts add up to this fraction of its rows. This limits write amplification:
# small merges leave most of the table untouched, and each row is compacted only a few times.
REWRITE_FRACTION = 0.25

# This many deletion masks cover 400 million rows and take about 70 MB to broadcast.
MAX_BROADCAST_MASKS = 100_000

# Files are rewritten once more than this fraction of their rows would be masked.
MAX_MASKED_FRACTION = 0.25

# The table version that wrote each row. Null in adopted files.
_VERSION = "_version"


class MissingTableError(LookupError):
    """A table or view was read before it was published."""


class Part(NamedTuple):
    """A directory of Parquet files whose rows were written at or before table version `version`.

    Files listed in `dropped` have been rewritten and are no longer active. If the part has `pending` keys, the rows
    they replace are still in earlier parts and must be filtered out on read. Readers also filter out the part's own
    rows that are marked in the deletion masks at `masks`. Within a version, all masked parts share that location.
    """

    location: str
    version: int
    pending: int = 0
    dropped: tuple[str, ...] = ()
    masks: str | None = None


def file_filter_sql(names: Iterable[str]) -> str:
    """Build a SQL predicate that selects files by their URI-encoded names. Spark prunes all other files."""
    quoted = ", ".join("'{}'".format(name.replace("'", "\\'")) for name in names)
    return f"_metadata.file_name IN ({quoted})" if quoted else "false"


@dataclass(frozen=True)
class Snapshot:
    """A published version of a table, which remains readable after later versions are published.

    `origin` is the version of the last full overwrite. There have been only merges since.
    """

    spark: SparkSession
    schema: StructType
    parts: tuple[Part, ...]
    version: int = 0
    origin: int = 0
    key: tuple[str, ...] = ()
    cluster_by: str | None = None
    progress: Mapping = field(default_factory=dict)

    @classmethod
    def of_files(cls, spark: SparkSession, location: str) -> "Snapshot":
        """Create a snapshot of plain Parquet data. Its version is 0, meaning that it has no history."""
        return cls(
            spark,
            spark.read.parquet(location).schema,
            (Part(qualify_path(spark, location), version=1),),
        )

    @property
    def settled(self) -> list[Part]:
        return [part for part in self.parts if not part.pending]

    @property
    def pending(self) -> list[Part]:
        return [part for part in self.parts if part.pending]

    def read(self, since_version: int = 0, placed: bool = False) -> DataFrame:
        """Read all rows, or only those written after `since_version`, skipping parts that have no such rows.

        If `placed` is true, include the row position columns.
        """
        df = self.rows_of(
            [part for part in self.parts if part.version > since_version], placed
        )
        return (df.filter(col(_VERSION) > since_version) if since_version else df).drop(
            _VERSION
        )

    def unchanged_since(self, version: int) -> DataFrame:
        """Return the rows written at or before `version`."""
        return (
            self.rows_of(self.parts)
            .filter(coalesce(_VERSION, lit(1)) <= version)
            .drop(_VERSION)
        )

    def last_written(self) -> DataFrame:
        """Return the rows from the most recent write."""
        return self.read(since_version=max(part.version for part in self.parts) - 1)

    def replaced_in(self, previous: "Snapshot") -> DataFrame:
        """Return the rows of an earlier snapshot that have since been replaced by merges.

        If all its files are still active and no keys are pending, the masks identify those rows without a key lookup.
        """
        current_parts = {(part.location, part.dropped) for part in self.parts}
        if self.pending or any(
            (part.location, part.dropped) not in current_parts
            for part in previous.parts
        ):
            return self.keys_of(self.read(since_version=previous.version)).matching(
                previous.read()
            )
        if (masks := self.hidden_in(self.parts)) is None:
            return previous.read().limit(0)
        return (
            previous.read(placed=True)
            .join(masks, expr(IS_MASKED), "left_semi")
            .drop(*POSITION_COLUMNS)
        )

    def keys_of(self, rows: DataFrame) -> KeyLookup:
        """Build a lookup for finding the keys of `rows` in this table."""
        return KeyLookup(rows, self.key, self.cluster_by)

    def rows_of(self, parts: Sequence[Part], placed: bool = False) -> DataFrame:
        """Read the given parts with row versions. A pending part supersedes rows with its keys in earlier parts."""

        def scan_parts(subset: Sequence[Part]) -> DataFrame:
            return (
                with_row_positions(self.scan(subset)) if placed else self.scan(subset)
            )

        df = scan_parts([part for part in parts if not part.pending])
        if (masks := self.hidden_in(parts)) is not None:
            df = (
                df.join(masks, expr(IS_MASKED), "left_anti")
                if placed
                else unmasked(df, masks)
            )
        for updates in (scan_parts([part]) for part in parts if part.pending):
            df = updates.unionByName(
                df.join(
                    broadcast(updates.select(*self.key)), list(self.key), "left_anti"
                )
            )
        return df

    def hidden_in(self, parts: Sequence[Part]) -> DataFrame | None:
        """Return the deletion masks for replaced rows still stored in the given parts, or None if there are none."""
        location = next((part.masks for part in parts if part.masks), None)
        return (
            broadcast(self.spark.read.schema(MASKS_SCHEMA).parquet(location))
            if location
            else None
        )

    def scan(self, parts: Sequence[Part]) -> DataFrame:
        """Read the active files of the given parts in a single scan."""
        reader = self.spark.read.schema(
            StructType([*self.schema]).add(_VERSION, "long")
        )
        if not parts:
            return reader.parquet(self.parts[-1].location).filter("false")
        df = reader.parquet(*(part.location for part in parts))
        dropped = [name for part in parts for name in part.dropped]
        return df.filter(f"NOT {file_filter_sql(dropped)}") if dropped else df


class Table:
    """A table stored in `folder`. Supports one writer at a time.

    `key` is persisted when the table is created or overwritten, so readers don't need to supply it. Without a key,
    merges append. `cluster_by` is persisted too, and sets the sort order of compacted parts. It must be the last key
    column or a column that is functionally dependent on the key.

    The lookup of replaced rows is deferred while at most `max_pending` keys are pending. With 0, nothing is deferred
    and every merge rewrites the affected files. `on_publish` is called after each version is published.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        *,
        cluster_by: str | None = None,
        max_pending: int = MAX_BROADCAST_KEYS,
        on_publish: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.key = tuple(key)
        self.cluster_by = cluster_by or (self.key[-1] if key else None)
        self.journal = Journal(spark, posixpath.join(folder, "_journal"))
        self._max_pending = min(max_pending, MAX_BROADCAST_KEYS)
        self._on_publish = on_publish

    def snapshot(self, version: int | None = None) -> Snapshot | None:
        """The given or else the current version; None if nothing is published yet."""
        version = version or len(self.journal)
        if not version:
            return None
        record = self.journal.read(version)
        parts = tuple(
            _map_part_paths(Part(*part), self._resolve) for part in record["parts"]
        )
        layout = record["origin"], tuple(record["key"]), record["cluster_by"]
        return Snapshot(
            self.spark,
            StructType.fromJson(record["schema"]),
            parts,
            version,
            *layout,
            record["progress"],
        )

    def current(self) -> Snapshot:
        snapshot = self.snapshot()
        if snapshot is None:
            raise MissingTableError(f"nothing is published in {self.folder}")
        return snapshot

    def read(self) -> DataFrame:
        return self.current().read()

    def adopt(self, location: str) -> Snapshot:
        """Initialize the table from a Parquet file or plain directory, without copying or ever modifying the files."""
        source = Snapshot.of_files(self.spark, location)
        return self._publish(
            replace(
                source, version=1, origin=1, key=self.key, cluster_by=self.cluster_by
            )
        )

    def replace(self, rows: DataFrame, progress: Mapping | None = None) -> Snapshot:
        """Overwrite the table with the given rows and progress."""
        version = len(self.journal) + 1
        parts = (self._write_new(rows, version),)
        layout = (self.key, self.cluster_by)
        return self._publish(
            Snapshot(
                self.spark,
                rows.schema,
                parts,
                version,
                version,
                *layout,
                progress or {},
            )
        )

    def merge(self, rows: DataFrame, progress: Mapping | None = None) -> Snapshot:
        """Upsert `rows`, replacing all stored rows with matching keys, and update the given progress entries.

        New columns are added to the schema and are null in existing rows. Column types cannot change.
        """
        base = self.snapshot()
        if base is None:
            return self.replace(rows, progress)
        new_fields = [
            field for field in rows.schema if field.name not in base.schema.names
        ]
        schema = StructType([*base.schema, *new_fields])
        require_columns(
            rows.schema, StructType([schema[name] for name in rows.columns])
        )
        merged = replace(
            base,
            version=base.version + 1,
            schema=schema,
            progress=base.progress | (progress or {}),
        )
        return self._publish(
            self._with_few_parts(
                self._with_part(merged, self._write_new(rows, merged.version))
            )
        )

    def compact(self) -> Snapshot:
        """Rewrite the table as a single part sorted by `cluster_by`, preserving its rows and progress."""
        base = self.current()
        if len(base.parts) == 1:
            return base
        return self._publish(
            replace(
                base, version=base.version + 1, parts=(self._fold(base, base.parts),)
            )
        )

    def obsolete_parts(self, keep_versions: int, held: Iterable[int] = ()) -> list[str]:
        """List the directories and files not referenced by the last `keep_versions` versions or any `held` version.

        Deleting them is left to the owner's retention policy.
        """
        if keep_versions < 1:
            raise ValueError("the current version is always kept")
        latest = len(self.journal)
        retained_versions = sorted(
            {*range(max(latest - keep_versions, 0) + 1, latest + 1), *held},
            reverse=True,
        )
        # The oldest version that references a part has dropped the fewest of its files, so it takes precedence.
        parts = [
            part
            for version in retained_versions
            for part in self.snapshot(version).parts
        ]
        in_use = {part.location: part for part in parts}
        matches = (
            re.fullmatch(r"v(\d+)-\w+", name)
            for name in list_names(self.spark, self.folder)
        )
        # Skip directories named for the current or next version, as an active writer may still be writing to them.
        finished = {
            self._resolve(match[0])
            for match in matches
            if match and int(match[1]) < latest
        }
        files = {
            posixpath.join(folder, name)
            for folder in finished & in_use.keys()
            for name in in_use[folder].dropped
        }
        return sorted(finished - in_use.keys() - {part.masks for part in parts} | files)

    def _with_part(self, snapshot: Snapshot, new_part: Part) -> Snapshot:
        """Add a part, either leaving it pending or immediately removing the rows it replaces."""
        if not snapshot.key:
            return replace(snapshot, parts=(*snapshot.parts, new_part))
        if self._max_pending or snapshot.pending:
            deferred = replace(
                snapshot,
                parts=(
                    *snapshot.parts,
                    new_part._replace(pending=snapshot.scan([new_part]).count()),
                ),
            )
            if sum(part.pending for part in deferred.pending) <= self._max_pending:
                return deferred
            if snapshot.pending:
                new_part = self._fold(deferred, deferred.pending)._replace(
                    version=new_part.version
                )
        return replace(
            snapshot,
            parts=(
                *self._without(snapshot, snapshot.keys_of(snapshot.scan([new_part]))),
                new_part,
            ),
        )

    def _without(self, snapshot: Snapshot, keys: KeyLookup) -> list[Part]:
        """Return the settled parts with rows matching `keys` removed. Matches are found by scanning the key columns.

        If there are too many keys to broadcast, deletion masks are broadcast instead to avoid shuffling the other rows.
        """
        scan = snapshot.scan(snapshot.settled)
        old_masks = snapshot.hidden_in(snapshot.settled)
        positions = keys.matching(
            with_row_positions(scan).select(
                *{*snapshot.key, snapshot.cluster_by}, *POSITION_COLUMNS
            )
        ).select(*POSITION_COLUMNS)
        if keys.are_few and old_masks is None:
            affected_files = {
                name for (name,) in positions.select("_file").distinct().collect()
            }
            return self._rewritten(snapshot, affected_files, keys.lacking)
        if old_masks is not None:
            positions = positions.unionByName(get_masked_positions(scan, old_masks))
        location = self._write(build_masks(positions), snapshot.version).location
        masks = self.spark.read.schema(MASKS_SCHEMA).parquet(location)
        file_names, mask_count, masked_row_count = masks.agg(
            collect_set("_mask_file"), count("*"), F.sum("_mask_rows")
        ).first()
        affected_files = set(file_names)
        if mask_count <= MAX_BROADCAST_MASKS:
            if (
                affected_files
                and self._max_pending
                and masked_row_count
                <= MAX_MASKED_FRACTION
                * scan.filter(file_filter_sql(affected_files)).count()
            ):
                return [
                    part._replace(
                        masks=(
                            location
                            if _list_active_files(snapshot, part) & affected_files
                            else None
                        )
                    )
                    for part in snapshot.settled
                ]
            masks = broadcast(masks)
        return self._rewritten(snapshot, affected_files, partial(unmasked, masks=masks))

    def _rewritten(
        self,
        snapshot: Snapshot,
        affected_files: set[str],
        row_filter: Callable[[DataFrame], DataFrame],
    ) -> list[Part]:
        """Rewrite `affected_files` with `row_filter` applied, and return the resulting settled parts.

        `affected_files` must include every file that has masked rows.
        """
        if not affected_files:
            return snapshot.settled
        parts, versions = [], []
        for part in snapshot.settled:
            files = _list_active_files(snapshot, part)
            if files & affected_files:
                versions.append(part.version)
            if files - affected_files:
                parts.append(
                    part._replace(
                        dropped=(*part.dropped, *sorted(files & affected_files)),
                        masks=None,
                    )
                )
        rewritten_part = self._write(
            row_filter(
                snapshot.scan(snapshot.settled).filter(file_filter_sql(affected_files))
            ),
            snapshot.version,
        )
        return [*parts, rewritten_part._replace(version=max(versions))]

    def _with_few_parts(self, snapshot: Snapshot) -> Snapshot:
        settled, pending = snapshot.settled, snapshot.pending
        if len(pending) > MAX_PENDING_PARTS:
            pending = [
                self._fold(snapshot, pending)._replace(
                    pending=sum(part.pending for part in pending)
                )
            ]
        if len(settled) > MAX_PARTS:
            parts_by_size = sorted(
                ((snapshot.scan([part]).count(), part) for part in settled),
                reverse=True,
            )
            sizes, settled = zip(*parts_by_size, strict=True)
            candidates = (
                i
                for i, size in enumerate(sizes[:-3])
                if sum(sizes[i + 1 :]) >= REWRITE_FRACTION * size
            )
            compact_from = next(candidates, len(sizes) - 3)
            settled = [
                *settled[:compact_from],
                self._fold(snapshot, settled[compact_from:]),
            ]
        return replace(snapshot, parts=(*settled, *pending))

    def _fold(self, snapshot: Snapshot, parts: Sequence[Part]) -> Part:
        """Compact the given parts into one, in which each file covers a narrow range of `cluster_by`."""
        df = snapshot.rows_of(parts)
        if snapshot.cluster_by:
            # Salt with the partition ID so that the rows of a skewed value can span several files.
            df = df.withColumn("_task", spark_partition_id()).repartitionByRange(
                snapshot.cluster_by, "_task"
            )
            df = df.drop("_task").sortWithinPartitions(snapshot.cluster_by)
        return self._write(df, snapshot.version)._replace(
            version=max(part.version for part in parts)
        )

    def _write_new(self, rows: DataFrame, version: int) -> Part:
        return self._write(
            rows.withColumn(_VERSION, parameterized_literal(lit(version).cast("long"))),
            version,
        )

    def _write(self, rows: DataFrame, version: int) -> Part:
        location = self._resolve(f"v{version}-{uuid4().hex[:12]}")
        # Hex-encoded hash keys make up most of a warehouse. Zstandard halves their size; Snappy can't compress them.
        rows.write.parquet(location, compression="zstd")
        return Part(location, version)

    def _publish(self, snapshot: Snapshot) -> Snapshot:
        record = {
            "origin": snapshot.origin,
            "key": snapshot.key,
            "cluster_by": snapshot.cluster_by,
            "schema": snapshot.schema.jsonValue(),
            "parts": [
                _map_part_paths(part, lambda name: name.removeprefix(self._resolve("")))
                for part in snapshot.parts
            ],
            "progress": snapshot.progress,
        }
        self.journal.write(snapshot.version, record)
        if self._on_publish:
            self._on_publish()
        return snapshot

    def _resolve(self, name: str) -> str:
        """Resolve a journal path. The table's own parts use relative paths so that the warehouse can be moved."""
        return name if "/" in name else posixpath.join(self.folder, name)


def _list_active_files(snapshot: Snapshot, part: Part) -> set[str]:
    """Return the names of a part's files, excluding dropped ones."""
    return {
        posixpath.basename(file) for file in snapshot.scan([part]).inputFiles()
    } - set(part.dropped)


def _map_part_paths(part: Part, map_path: Callable[[str], str]) -> Part:
    """Apply `map_path` to a part's paths when writing it to or reading it from the journal."""
    masks = map_path(part.masks) if part.masks else None
    return part._replace(
        location=map_path(part.location), dropped=tuple(part.dropped), masks=masks
    )
