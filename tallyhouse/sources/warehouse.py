"""Atomic commits across multiple Parquet tables.

Data is only ever written to new folders, ``<root>/<table>/<random name>``. A *release* is committed by writing its
manifest, ``<root>/_releases/<number>.json``, which lists the folders that make up each table. A job that fails before
the commit leaves nothing visible to readers and can simply be rerun. A warehouse supports one writer at a time.

A small change to a large table is written as a *patch*: the inserted, updated and deleted rows, which are merged by
key on read. Rows known to be inserts supersede no existing rows, so they need no join on read, whatever their volume.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.sql import unique_name
from tallyhouse.operators.constraints import UnvalidatedChanges, enforce_constraints
from tallyhouse.operators.joins import (
    MAX_KEY_BYTES,
    estimate_hash_table_size_sql,
    join_lookup,
    with_join_hint,
)
from tallyhouse.operators.key_set import KeySet, filter_by_keys
from tallyhouse.operators.updates import (
    flatten_changes,
    diff_by_key,
    latest_by_key,
    upsert_by_key,
    union_all,
)
from tallyhouse.session import (
    configure_session,
    materialize,
    new_run_folder,
    get_shuffle_partitions,
)
from tallyhouse.sources.files import Folder, absolute_path, get_size_bytes
from tallyhouse.sources.layout import (
    DELETED_COLUMN,
    INSERTED_COLUMN,
    Layout,
    patch_spec,
)
from tallyhouse.sources.spec import TableSpec

PARALLEL_WRITES = 8

# Minimum number of small folders or patches to merge at once.
MERGE_FAN_IN = 4
# Upper bound on the size of a folder that contains only Parquet metadata and no rows.
MAX_EMPTY_BYTES = 8192
# Metadata key for the bucket count. If unset, the first write uses the session's shuffle partition count.
BUCKETS_METADATA_KEY = "buckets"


class Snapshot:
    """A read-only view of all tables as of one release, isolated from later releases."""

    def __init__(self, spark: SparkSession, root: str, number: int, manifest: Mapping):
        self.spark = spark
        self.root = root
        self.number = number
        self._folders: dict[str, list[str]] = dict(manifest.get("folders", {}))
        self._patches: dict[str, list[str]] = dict(manifest.get("patches", {}))
        self._runs: list[str] = list(manifest.get("runs", []))
        self._notes: dict[str, object] = dict(manifest.get("notes", {}))
        # Tables whose initial load is complete, because they were adopted or fully overwritten.
        self._opened: list[str] = list(manifest.get("opened", []))
        # Per folder: the predicates matching its replaced rows, and its weight (bytes of its data as first written).
        self._replaced: dict[str, list[str]] = dict(manifest.get("replaced", {}))
        self._weights: dict[str, int] = dict(manifest.get("weights", {}))
        self._layouts: dict[str, dict] = dict(manifest.get("layouts", {}))
        # Per patch: the measured in-memory size of the keys it supersedes.
        self._key_bytes: dict[str, int] = dict(manifest.get("key_bytes", {}))
        # Per table: the constraints it last passed, its parent tables, and its own and their folders at that time.
        self._checked: dict[str, dict] = dict(manifest.get("checked", {}))

    def has(self, spec: TableSpec) -> bool:
        return spec.name in self._folders

    def has_run(self, run_id: str) -> bool:
        """Return whether a release has recorded this run as completed."""
        return run_id in self._runs

    def note(self, key: str, default: object = None) -> object:
        """Return the metadata value that a release stored under ``key``."""
        return self._notes.get(key, default)

    def read(
        self, spec: TableSpec, date_range: tuple[date, date] | None = None
    ) -> DataFrame:
        """Read a table, returning an empty DataFrame if it was never written.

        For a table partitioned by month, an inclusive ``date_range`` filters the rows and prunes the other months.
        """
        df = union_all(self._layers(spec, date_range))
        return (
            df.filter(col(spec.monthly_by).between(*date_range)) if date_range else df
        )

    def join(self, left: TableSpec, right: TableSpec) -> DataFrame:
        """Join two tables on their shared bucket column. Other duplicate columns are taken from the left table.

        Patch rows are joined separately, so the base rows can use a bucketed join without a shuffle.
        """
        drop_columns = set(left.columns) - {left.bucketed_by}
        pairs = product(self._layers(left), self._layers(right))
        return union_all(
            left_df.join(right_df.drop(*drop_columns), left.bucketed_by)
            for left_df, right_df in pairs
        )

    def split_since(
        self, previous: Snapshot, spec: TableSpec
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the rows untouched since the ``previous`` snapshot, the other old rows, and the other new rows.

        If only patches were added since, the last two cover just the patched keys, so only those need to be compared.
        """
        old_df = previous.read(spec)
        new_df = self.read(spec)
        empty_df = spec.empty(self.spark)
        n_patches = len(previous.patches(spec))
        old_filters, new_filters = (
            {
                folder: snap.current_rows(folder)
                for folder in snap.folders(spec) + snap.patches(spec)[:n_patches]
            }
            for snap in (previous, self)
        )
        if old_filters != new_filters:
            return empty_df, old_df, new_df
        if not (patches := self.patches(spec)[n_patches:]):
            return new_df, empty_df, empty_df
        unchanged_df, upserted_df = self._patched(spec, old_df, patches)
        return (
            unchanged_df,
            self._join_hidden(spec, old_df, patches, "left_semi"),
            upserted_df,
        )

    def unseen(
        self,
        feed_df: DataFrame,
        number: str,
        *specs: TableSpec,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Deduplicate a feed and drop messages whose sequence ``number`` is already in any of the given tables.

        Sequence numbers increase in arrival order, so only the newest files can contain a duplicate. The feed's
        minimum sequence number is pushed down to the scans to skip older files.

        If ``order`` is given, the deduplication shuffle also sorts the messages by those columns.
        """
        stored_dfs = [
            self.read(spec).select(number) for spec in specs if self.has(spec)
        ]
        new_df = feed_df if order else feed_df.distinct()
        if stored_dfs:
            processed_df = union_all(stored_dfs).filter(
                col(number) >= feed_df.agg(F.min(number)).first()[0]
            )
            new_df = new_df.join(processed_df, number, "left_anti")
        return (
            new_df.repartitionByRange(*order, number)
            .distinct()
            .sortWithinPartitions(*order)
            if order
            else new_df
        )

    def folders(self, spec: TableSpec) -> list[str]:
        """Return the base folders, whose ``current_rows`` make up the table before patches are applied."""
        return list(self._folders.get(spec.name, []))

    def patches(self, spec: TableSpec) -> list[str]:
        """Return the patch folders that are merged into the table by key on read, oldest first."""
        return list(self._patches.get(spec.name, []))

    def current_rows(self, folder: str) -> str:
        """Return a SQL predicate matching the rows of a folder that have not been replaced."""
        return (
            " AND ".join(
                f"({condition}) IS NOT TRUE"
                for condition in self._replaced.get(folder, [])
            )
            or "true"
        )

    def layout(self, folder: str) -> Layout:
        return Layout(**self._layouts.get(folder, {}))

    def can_broadcast(self, *patches: str) -> bool:
        """Return whether the keys the patches supersede are small enough to broadcast, avoiding a table shuffle."""
        return (
            sum(self._key_bytes.get(folder, math.inf) for folder in patches)
            <= MAX_KEY_BYTES
        )

    def _layers(
        self, spec: TableSpec, date_range: tuple[date, date] | None = None
    ) -> list[DataFrame]:
        if not self.has(spec):
            return [spec.empty(self.spark)]
        return self._patched(
            spec, self._scan(spec, self.folders(spec), date_range), self.patches(spec)
        )

    def _patched(
        self, spec: TableSpec, df: DataFrame, patches: Sequence[str]
    ) -> list[DataFrame]:
        """Return the base rows that no patch supersedes and, if there are patches, their latest non-deleted rows."""
        if not patches:
            return [df]
        if any(self._key_bytes.get(folder) != 0 for folder in patches):
            df = self._join_hidden(spec, df, patches, "left_anti")
        return [
            df,
            self._scan_patches(spec, patches)
            .filter(f"{DELETED_COLUMN} IS NOT TRUE")
            .drop(DELETED_COLUMN, INSERTED_COLUMN),
        ]

    def _hidden_keys(self, spec: TableSpec, patches: Sequence[str]) -> DataFrame:
        return (
            self._scan(patch_spec(spec), patches)
            .filter(f"{INSERTED_COLUMN} IS NOT TRUE")
            .select(spec.key)
        )

    def _join_hidden(
        self, spec: TableSpec, df: DataFrame, patches: Sequence[str], how: str
    ) -> DataFrame:
        superseded_keys_df = with_join_hint(
            self._hidden_keys(spec, patches), self.can_broadcast(*patches)
        )
        return join_lookup(df, superseded_keys_df, spec.key, how=how, nulls_match=True)

    def _scan(
        self,
        spec: TableSpec,
        folders: Sequence[str],
        date_range: tuple[date, date] | None = None,
    ) -> DataFrame:
        groups = defaultdict(list)
        for folder in folders:
            groups[self.layout(folder), self.current_rows(folder)].append(folder)
        scans = (
            layout.read(self.spark, spec, paths, date_range).filter(condition)
            for (layout, condition), paths in groups.items()
        )
        return union_all(scans)

    def _scan_patches(self, spec: TableSpec, folders: Sequence[str]) -> DataFrame:
        return latest_by_key(
            [self._scan(patch_spec(spec), [folder]) for folder in folders], spec.key
        )

    def _manifest(self) -> dict:
        active_folders = {
            folder
            for paths in (*self._folders.values(), *self._patches.values())
            for folder in paths
        }
        return {
            "folders": self._folders,
            "patches": {
                table: paths for table, paths in self._patches.items() if paths
            },
            "runs": self._runs,
            "notes": self._notes,
            "opened": sorted(set(self._opened)),
            "replaced": {
                folder: value
                for folder, value in self._replaced.items()
                if folder in active_folders
            },
            "weights": {
                folder: value
                for folder, value in self._weights.items()
                if folder in active_folders
            },
            "layouts": {
                folder: value
                for folder, value in self._layouts.items()
                if folder in active_folders
            },
            "key_bytes": {
                folder: value
                for folder, value in self._key_bytes.items()
                if folder in active_folders
            },
            "checked": {
                table: {
                    **record,
                    "folders": sorted(active_folders.intersection(record["folders"])),
                }
                for table, record in self._checked.items()
            },
        }


class Release(Snapshot):
    """A warehouse transaction, committed when its ``with`` block exits without an error.

    Writes run concurrently in the background. Reading a table waits for its pending writes and includes them.
    """

    def __init__(self, base: Snapshot, manifests: Folder, patch: bool):
        super().__init__(base.spark, base.root, base.number + 1, base._manifest())
        self._manifests = manifests
        self._base = base
        self._patch = patch
        self._pool = ThreadPoolExecutor(PARALLEL_WRITES)
        self._writes: dict[str, list[Future]] = {}
        self._changes: dict[str, DataFrame] = {}

    def __enter__(self) -> Release:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self._pool.shutdown(cancel_futures=error is not None)
        if error is not None:
            return
        for table in self._writes:
            self._await_writes(table)
            self._leave_out_empty_folders(table)
        if self._manifest() == self._base._manifest():
            self.number = self._base.number
        else:
            self._manifests.create(
                _manifest_name(self.number), json.dumps(self._manifest(), indent=1)
            )

    def adopt(self, spec: TableSpec, path: str) -> None:
        """Register existing Parquet data as a table's initial load, without copying or ever modifying it.

        Previously appended rows are kept. This is a no-op if the table was already adopted or fully overwritten.
        """
        if spec.name not in self._opened:
            self._opened.append(spec.name)
            self._folders[spec.name] = [
                absolute_path(self.spark, path),
                *self.folders(spec),
            ]

    def replace(self, spec: TableSpec, df: DataFrame) -> Future[DataFrame]:
        """Overwrite the table with ``df``. Return a future of the written rows, read back from storage."""
        self._opened.append(spec.name)
        return self._rewrite(spec, df)

    def append(self, spec: TableSpec, df: DataFrame) -> Future[DataFrame]:
        """Append rows with new keys, creating the table if needed. Return a future of those rows as read back."""
        existing_folders = self.folders(spec)
        if self._patch:
            existing_folders = self._merge_tail(
                spec,
                sorted(existing_folders, key=self._weight, reverse=True),
                self._scan,
            )
        folder, future = self._write(spec, df)
        self._folders[spec.name] = [*existing_folders, folder]
        return future

    def replace_where(
        self, spec: TableSpec, condition: str, df: DataFrame
    ) -> Future[DataFrame]:
        """Replace the rows matching a SQL condition with ``df``. All other rows stay in their existing files."""
        if self.patches(spec):
            self.compact(spec)
        self._doubt_children(spec)
        for folder in self.folders(spec):
            self._replaced[folder] = list(
                dict.fromkeys([*self._replaced.get(folder, []), condition])
            )
        return self.append(spec, df)

    def upsert(self, spec: TableSpec, df: DataFrame) -> None:
        """Insert or replace whole rows. ``df`` must have at most one row per primary key."""
        df = spec.conform(df)
        if self._patch and self.has(spec):
            self._add_patch(spec, df)
        else:
            self.replace(spec, upsert_by_key(self.read(spec), df, spec.primary_key))

    def sync(self, spec: TableSpec, df: DataFrame, scope: KeySet | None = None) -> None:
        """Replace the whole table, or only the rows with a key in ``scope``, with ``df``.

        With a scope, or in patch mode, only the diff against an existing table is written.
        """
        if not (self.has(spec) and (self._patch or scope)):
            self.replace(spec, df)
            return
        changes_df = materialize(
            diff_by_key(
                filter_by_keys(scope, self.read(spec)), spec.conform(df), spec.key
            )
        )
        self._changes[spec.name] = changes_df
        if changes_df.isEmpty():
            return
        patch_df = flatten_changes(changes_df).withColumn(
            DELETED_COLUMN, col("action") == "delete"
        )
        if self._are_new(spec, patch_df.filter("action = 'insert'"), scope):
            patch_df = patch_df.withColumn(INSERTED_COLUMN, col("action") == "insert")
        self._add_patch(spec, patch_df)

    def changes(self, spec: TableSpec) -> DataFrame:
        """Return the changes from the table's last ``sync``, or else from this release, in ``diff_by_key`` format."""
        if spec.name in self._changes:
            return self._changes[spec.name]
        return diff_by_key(self._base.read(spec), self.read(spec), spec.key)

    def admit(self, spec: TableSpec, df: DataFrame) -> None:
        """Validate and append ``df``. Raise ``ConstraintError`` before writing if a constraint would be violated."""
        new_df, pending = spec.with_defaults(df), self._unchecked(spec)
        proposed_df = self.read(spec).unionByName(new_df)
        if pending:
            pending = UnvalidatedChanges(
                new_df if pending.rows is None else pending.rows.unionByName(new_df),
                pending.lost_parents,
            )
        enforce_constraints(
            [spec],
            lambda table: proposed_df if table is spec else self.read(table),
            lambda _: pending,
        )
        self.append(spec, df)
        self._record_check(spec)

    def compact(self, spec: TableSpec) -> None:
        """Rewrite a table into one folder, dropping replaced rows and applying its patches."""
        self._rewrite(spec, self.read(spec)).result()

    def forget(self, *specs: TableSpec) -> None:
        """Drop tables from the manifest so they can be rebuilt. Their files remain readable by earlier releases."""
        for spec in specs:
            self._folders.pop(spec.name, None)
            self._patches.pop(spec.name, None)
            self._checked.pop(spec.name, None)
            self._doubt_children(spec)
            self._opened = [table for table in self._opened if table != spec.name]
        self._replaced = self._manifest()["replaced"]

    def record_note(self, key: str, value: object) -> None:
        """Store a small JSON metadata value, committed atomically with this release's data."""
        self._notes[key] = value

    def record_run(self, run_id: str) -> None:
        """Mark a run that must not be repeated as completed, atomically with this release's data."""
        if not self.has_run(run_id):
            self._runs.append(run_id)

    def check(self, *specs: TableSpec) -> None:
        """Raise ``ConstraintError``, aborting the release, if the written rows violate a table constraint.

        Validation is incremental: it covers only rows that any release wrote or deleted since the last passing check.
        """
        enforce_constraints(specs, self.read, self._unchecked)
        for spec in specs:
            self._record_check(spec)

    def _layers(
        self, spec: TableSpec, date_range: tuple[date, date] | None = None
    ) -> list[DataFrame]:
        self._await_writes(spec.name)
        return super()._layers(spec, date_range)

    def _unchecked(self, spec: TableSpec) -> UnvalidatedChanges | None:
        """Return the changes since the table last passed validation, or None if it needs full validation."""
        record = self._checked.get(spec.name, {})
        if record.get("rules") != unique_name(spec.name, spec) or set(
            record["folders"]
        ).isdisjoint(self.folders(spec)):
            return None
        for table in (spec, *spec.parents):
            self._await_writes(table.name)

        def filter_unvalidated(folders: Sequence[str]) -> list[str]:
            return [
                folder
                for folder in folders
                if folder not in record["folders"] and self._weights.get(folder) != 0
            ]

        folders = filter_unvalidated(self.folders(spec))
        patches = filter_unvalidated(self.patches(spec))
        added_df = self._scan(spec, folders) if folders else spec.empty(self.spark)
        parent_patches = {
            parent: paths
            for parent in spec.parents
            if (paths := filter_unvalidated(self.patches(parent)))
        }
        parent_deletes = {
            parent: self._scan(patch_spec(parent), paths).filter(DELETED_COLUMN)
            for parent, paths in parent_patches.items()
        }
        return UnvalidatedChanges(
            (
                union_all(self._patched(spec, added_df, patches))
                if folders or patches
                else None
            ),
            {parent: df for parent, df in parent_deletes.items() if not df.isEmpty()},
        )

    def _record_check(self, spec: TableSpec) -> None:
        folders = [
            folder
            for table in (spec, *spec.parents)
            for folder in self.folders(table) + self.patches(table)
        ]
        parents = [parent.name for parent in spec.parents]
        self._checked[spec.name] = {
            "rules": unique_name(spec.name, spec),
            "parents": parents,
            "folders": folders,
        }

    def _doubt_children(self, spec: TableSpec) -> None:
        """Force full revalidation of the tables that reference this one, since it may have untracked deletes."""
        for table, record in list(self._checked.items()):
            if spec.name in record["parents"]:
                self._checked.pop(table, None)

    def _are_new(self, spec: TableSpec, df: DataFrame, scope: KeySet | None) -> bool:
        """Return whether rows that are new to the scope are also new to the table.

        An existing row can move into a scope only if the scope uses non-key columns.
        """
        if scope is None or set(scope.columns) <= set(spec.key):
            return True
        return KeySet(df.select(spec.key)).filter(self.read(spec)).isEmpty()

    def _merged_patches(self, spec: TableSpec, folders: Sequence[str]) -> DataFrame:
        """Merge patches into one. A superseded base row stays superseded even if a later patch reinserts its key."""
        superseded_keys_df = (
            self._hidden_keys(spec, folders)
            .distinct()
            .withColumn(INSERTED_COLUMN, lit(False))
        )
        latest_df = self._scan_patches(spec, folders).drop(INSERTED_COLUMN)
        return join_lookup(
            latest_df, superseded_keys_df, spec.key, nulls_match=True
        ).fillna(True, [INSERTED_COLUMN])

    def _add_patch(self, spec: TableSpec, df: DataFrame) -> None:
        existing_patches = self._merge_tail(
            patch_spec(spec), self.patches(spec), self._merged_patches
        )
        folder, _ = self._write(patch_spec(spec), df)
        self._patches[spec.name] = [*existing_patches, folder]

    def _rewrite(self, spec: TableSpec, df: DataFrame) -> Future[DataFrame]:
        self._doubt_children(spec)
        folder, future = self._write(spec, df)
        self._folders[spec.name] = [folder]
        self._patches.pop(spec.name, None)
        return future

    def _weight(self, folder: str) -> float:
        """Return a folder's weight: infinite for adopted data and this release's writes, so they are never merged."""
        return self._base._weights.get(folder, math.inf)

    def _merge_tail(
        self, spec: TableSpec, folders: list[str], read: Callable[..., DataFrame]
    ) -> list[str]:
        """Merge the longest suffix whose first folder weighs no more than the rest, and return the new folder list.

        As in size-tiered compaction, weights decrease geometrically, so the folder count grows logarithmically with
        the number of writes. Each merge roughly doubles a row's folder, so write amplification is also logarithmic.
        """
        weights = list(map(self._weight, folders))
        for start in range(len(folders) - MERGE_FAN_IN + 1):
            if 2 * weights[start] <= sum(weights[start:]) < math.inf:
                merged_folder, _ = self._write(
                    spec, read(spec, folders[start:]), sum(weights[start:])
                )
                return [*folders[:start], merged_folder]
        return folders

    def _leave_out_empty_folders(self, table: str) -> None:
        if table in self._folders:
            folders = self._folders[table]
            patches = self._patches.get(table, [])
            self._folders[table] = [
                folder for folder in folders if self._weights.get(folder) != 0
            ] or folders[:1]
            self._patches[table] = [
                folder for folder in patches if self._weights.get(folder) != 0
            ]

    def _write(
        self, spec: TableSpec, df: DataFrame, weight: int | None = None
    ) -> tuple[str, Future[DataFrame]]:
        folder = f"{self.root}/{spec.name}/{self.number:08d}-{uuid.uuid4().hex[:12]}"
        table_exists = self._base.has(spec)
        # All tables in a warehouse share one bucket count, so any two of them can use a bucketed join.
        n_buckets = (
            self._notes.setdefault(
                BUCKETS_METADATA_KEY, get_shuffle_partitions(self.spark)
            )
            if spec.bucketed_by
            else 0
        )
        layout = Layout(
            spec.bucketed_by, n_buckets, monthly=spec.monthly_by is not None
        )
        if layout != Layout():
            self._layouts[folder] = layout._asdict()

        @inheritable_thread_target(self.spark)
        def write() -> DataFrame:
            layout.write(spec.conform(df), spec, folder)
            written_df = layout.read(self.spark, spec, [folder])
            size_bytes = get_size_bytes(self.spark, folder)
            if DELETED_COLUMN in spec.columns:
                keys_df = self._hidden_keys(spec, [folder])
                self._key_bytes[folder] = keys_df.selectExpr(
                    estimate_hash_table_size_sql(keys_df)
                ).first()[0]
                is_noop = self._key_bytes[folder] == 0 and written_df.isEmpty()
            else:
                is_noop = (
                    table_exists
                    and size_bytes <= MAX_EMPTY_BYTES
                    and written_df.isEmpty()
                )
            self._weights[folder] = 0 if is_noop else weight or size_bytes
            return written_df

        future = self._pool.submit(write)
        self._writes.setdefault(spec.name, []).append(future)
        return folder, future

    def _await_writes(self, table: str) -> None:
        for future in self._writes.get(table, []):
            future.result()


class Warehouse:
    """A folder of tables with atomic multi-table commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = absolute_path(spark, root)
        self._manifests = Folder(spark, f"{self.root}/_releases")

    @classmethod
    def trial(cls, spark: SparkSession, job_name: str) -> Warehouse:
        """Create an empty scratch warehouse in the shared folder, to run a job without touching existing tables."""
        return cls(spark, new_run_folder(spark, job_name))

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Return a snapshot as of the given release, by default the latest."""
        number = self._newest_number() if number is None else number
        manifest = (
            json.loads(self._manifests.read(_manifest_name(number))) if number else {}
        )
        return Snapshot(self.spark, self.root, number, manifest)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read one table as of the latest release. Use a snapshot for consistent reads across tables."""
        return self.snapshot().read(spec)

    def release(self, patch: bool = False) -> Release:
        """Open the next release.

        With ``patch``, an upsert writes only the incoming rows (merge-on-read), which suits small changes to large
        tables. Otherwise an upsert rewrites the whole table (copy-on-write).
        """
        return Release(self.snapshot(), self._manifests, patch)

    def publish(self, tables: Mapping[TableSpec, DataFrame]) -> Snapshot:
        """Overwrite the given tables atomically. Nothing is committed if a constraint is violated."""
        with self.release() as release:
            for spec, df in tables.items():
                release.replace(spec, df)
            release.check(*tables)
        return release

    def _newest_number(self) -> int:
        # Release numbers are contiguous, so exponential search avoids listing a folder that streaming keeps growing.
        number, stride = 0, 1
        while stride:
            if self._manifests.has(_manifest_name(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return number


def _manifest_name(number: int) -> str:
    return f"{number:08d}.json"
