"""Versioned state directory that commits a job's writes to multiple Parquet tables atomically.

Every write goes to a new directory. A run commits by publishing one small manifest that lists each
table's current directories, and readers use the latest manifest. A run that fails before committing
therefore leaves no visible changes, and files are never overwritten or deleted.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimtally.functions.times import within_dates
from claimtally.sources import files
from claimtally.sources.parquet import (
    COMPACT_WRITE_OPTIONS,
    empty_table,
    read_table,
    prevent_broadcast_if_large,
    stored_bytes,
    list_table_paths,
)
from claimtally.sources.schemas import STRING, Table
from claimtally.sources.scratch import new_scratch_path
from claimtally.steps import step
from claimtally.tuning import BROADCAST_KEYS, unless_configured

# Compact small writes after this many upserts or appends, to keep reads cheap.
MAX_PATCHES = 30
MAX_APPENDS = 30

_MANIFESTS = "manifests"
_WRITE = "write"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_TASK_SIZE = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


class ConcurrentWriteError(RuntimeError):
    """Raised when another run committed first, so this run's writes were not committed."""


@dataclass
class _TableManifest:
    """The data directories of one table; rows in `patches` replace older rows with the same key.

    For a table with sequential ids, `highest_id` is the maximum id in these directories.
    """

    continues_input: bool = False
    folders: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    highest_id: int | None = None


@dataclass
class _Manifest:
    inputs: dict[str, str]
    version: int = 0
    tables: dict[str, _TableManifest] = field(default_factory=dict)
    marks: dict[str, str] = field(default_factory=dict)
    pinned_inputs: dict[str, str] = field(default_factory=dict)


class Snapshot:
    """A view of the state tables and their underlying inputs as of one manifest."""

    def __init__(self, spark: SparkSession, state_dir: str | None, manifest: _Manifest):
        self.spark = spark
        self._state_dir = state_dir
        self._manifest = manifest
        self._input_digests: dict[str, str] = {}

    @property
    def version(self) -> int:
        """The manifest version, which increments with each commit."""
        return self._manifest.version

    def read(
        self,
        table: Table,
        key_filter: Callable[[Sequence[DataFrame]], Sequence[DataFrame]] = list,
    ) -> DataFrame:
        """Read a table. `key_filter` can drop keys from the base and patch rows before they are merged."""
        entry = self._manifest.tables.get(table.name)
        with step(f"read {table.name}"):
            if entry is None:
                return key_filter([self._input(table)])[0]
            df = self._base(table, entry)
            if table.quarantine:
                quarantine_table = table.extended(name=table.quarantine, is_ledger=True)
                df = df.unionByName(self.read(quarantine_table))
            if not entry.patches:
                return key_filter([df])[0]
            df, patches_df = key_filter([df, self._scan(table, entry.patches)])
            return upsert_rows(
                df,
                (
                    _get_latest_records(patches_df, table)
                    if len(entry.patches) > 1
                    else patches_df
                ),
                table,
            )

    def read_dates(
        self, table: Table, first: date | None, last: date | None
    ) -> DataFrame:
        """Read a date range of a stored, date-partitioned table without listing the other partitions."""
        folders = [
            name
            for name in self._manifest.tables[table.name].folders
            if _is_partition_in_range(name, first, last)
        ]
        in_range = within_dates(F.col(table.partition_by), first, last)
        return self._scan(table, folders).drop(_WRITE).filter(in_range)

    def written_after(self, table: Table, version: int) -> DataFrame:
        """Return the rows written after `version`, which may include older rows rewritten by compaction."""
        return self._scan(table, self._writes_after(table, version)).drop(_WRITE)

    def changed_after(self, table: Table, version: int) -> bool:
        return bool(self._writes_after(table, version))

    def fingerprint(self, *tables: Table) -> str:
        """Return a hash that changes whenever these tables are written to or their input files change."""
        entries = self._manifest.tables
        sources = [
            (
                entry,
                (
                    self._input_digest(table)
                    if entry is None or entry.continues_input
                    else None
                ),
            )
            for table, entry in ((table, entries.get(table.name)) for table in tables)
        ]
        return _digest(sources)

    def stores(self, table: Table) -> bool:
        """Return whether a job has written the table."""
        return table.name in self._manifest.tables

    def mark(self, name: str) -> str | None:
        """Return a progress marker that a job committed together with its writes."""
        return self._manifest.marks.get(name)

    def _input(self, table: Table) -> DataFrame:
        if table.name in self._manifest.inputs:
            return read_table(self.spark, table, self._manifest.inputs[table.name])
        if table.is_ledger:
            return empty_table(self.spark, table)
        raise FileNotFoundError(
            f"no table {table.name} among the inputs {sorted(self._manifest.inputs)}"
        )

    def _input_digest(self, table: Table) -> str:
        """Hash the input file listing, cached on first use so a run never records later files as processed."""
        if table.name not in self._input_digests:
            input_path = self._manifest.inputs.get(table.name)
            with step(f"read {table.name}"):
                exists = input_path and files.exists(self.spark, input_path)
                self._input_digests[table.name] = _digest(
                    exists and files.list_data_files(self.spark, input_path)
                )
        return self._input_digests[table.name]

    def _base(self, table: Table, entry: _TableManifest) -> DataFrame:
        df = self._scan(table, entry.folders).drop(_WRITE)
        return self._input(table).unionByName(df) if entry.continues_input else df

    def _writes_after(self, table: Table, version: int) -> list[str]:
        entry = self._manifest.tables.get(table.name, _TableManifest())
        return [
            name
            for name in entry.folders + entry.patches
            if name >= _write_prefix(version + 1)
        ]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, table)
        base_path = f"{self._state_dir}/{table.name}"
        reader = self.spark.read.schema(table.schema.add(_WRITE, STRING)).option(
            "basePath", base_path
        )
        with unless_configured(
            self.spark, _LISTING_TASKS, self.spark.sparkContext.defaultParallelism
        ):
            df = reader.parquet(*(f"{base_path}/{name}" for name in folders))
        return df.select(*table.columns, _WRITE)


class Transaction(Snapshot):
    """A run's writes, visible to that run immediately and to other readers after commit.

    Date-partitioned writes are rebalanced by date, unless `gathered` says the caller already did so.
    """

    _n_writes = 0

    def append(self, table: Table, df: DataFrame, gathered: bool = False) -> DataFrame:
        """Append rows without changing existing ones, and return the appended rows as written."""
        new_folders = self._write(table, df, gathered)
        entry = self._contents(table)
        self._note_ids(table, entry, new_folders)
        entry.folders.extend(new_folders)
        if table.partition_by is None and len(entry.folders) > MAX_APPENDS:
            self._fold_appends(table, entry)
        return self._scan(table, new_folders).drop(_WRITE)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        entry = _TableManifest(folders=self._write(table, df))
        self._note_ids(table, entry, [])
        self._manifest.tables[table.name] = entry

    def replace_dates(
        self,
        table: Table,
        df: DataFrame,
        first: date | None,
        last: date | None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the partitions from `first` to `last`, dropping any in that range with no rows in `df`."""
        new_folders = self._write(table, df, gathered)
        if not all(_is_partition_in_range(name, first, last) for name in new_folders):
            raise ValueError(
                f"rows for {table.name} lie outside the dates {first} to {last}"
            )
        entry = self._contents(table)
        entry.folders = [
            name
            for name in entry.folders
            if not _is_partition_in_range(name, first, last)
        ] + new_folders

    def upsert(self, table: Table, df: DataFrame, rewrite: bool = False) -> DataFrame:
        """Upsert rows by key. Only `df` is written, unless `rewrite` requests a full table rewrite.

        Returns the written rows so that callers do not have to recompute them.
        """
        is_new = not self.stores(table) and table.name not in self._manifest.inputs
        if is_new or rewrite:
            self.replace(
                table, df if is_new else upsert_rows(self.read(table), df, table)
            )
            return self.read(table)
        new_folders = self._write(table, df)
        entry = self._contents(table)
        self._note_ids(table, entry, new_folders)
        entry.patches.extend(new_folders)
        if len(entry.patches) > MAX_PATCHES:
            self._fold_patches(table, entry)
        return self._scan(table, new_folders).drop(_WRITE)

    def highest_id(self, table: Table) -> int:
        """Return the maximum id of a table with sequential ids, or 0 if it is empty.

        The value is cached in the manifest, so the input is rescanned only when its files change.
        """
        entry = self._manifest.tables.get(
            table.name, _TableManifest(continues_input=True)
        )
        self._note_ids(table, entry, [])
        max_input_id = None
        if entry.continues_input:
            mark_name = f"{table.name}.highest_input_id"
            digest = self._input_digest(table)
            saved_digest, max_input_id = json.loads(
                self.mark(mark_name) or "[null, null]"
            )
            if saved_digest != digest:
                max_input_id = _highest(table, self._input(table))
                self.set_mark(mark_name, json.dumps([digest, max_input_id]))
        return max({entry.highest_id, max_input_id} - {None}, default=0)

    def set_mark(self, name: str, value: str) -> None:
        self._manifest.marks[name] = value

    def pin_input(self, table: Table, path: str) -> None:
        """Pin an input table to `path`, overriding the input directory for this and later runs."""
        qualified_path = files.qualify_path(self.spark, path)
        self._manifest.inputs[table.name] = self._manifest.pinned_inputs[table.name] = (
            qualified_path
        )

    def _contents(self, table: Table) -> _TableManifest:
        return self._manifest.tables.setdefault(
            table.name, _TableManifest(table.is_ledger)
        )

    def _note_ids(
        self, table: Table, entry: _TableManifest, new_folders: list[str]
    ) -> None:
        folders_to_scan = (
            new_folders
            if entry.highest_id is not None
            else entry.folders + entry.patches + new_folders
        )
        if table.is_numbered and folders_to_scan:
            max_id = _highest(table, self._scan(table, folders_to_scan))
            entry.highest_id = max({entry.highest_id, max_id} - {None}, default=None)

    def _fold_appends(self, table: Table, entry: _TableManifest) -> None:
        """Compact appends, skipping older ones until later ones outgrow them to limit write amplification."""
        sizes = [stored_bytes(self._scan(table, [name])) for name in entry.folders]
        start_index = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        entry.folders[start_index:] = self._write(
            table, self._scan(table, entry.folders[start_index:])
        )

    def _fold_patches(self, table: Table, entry: _TableManifest) -> None:
        """Compact the patches into one, or rewrite the whole table once they reach half the base size."""
        patches_df = self._scan(table, entry.patches)
        if 2 * stored_bytes(patches_df) >= stored_bytes(self._base(table, entry)):
            self.replace(table, self.read(table))
        else:
            entry.patches = self._write(table, _get_latest_records(patches_df, table))

    def _write(self, table: Table, df: DataFrame, gathered: bool = False) -> list[str]:
        """Write to a new directory whose name sorts after all of the table's earlier writes."""
        self._n_writes += 1
        name = f"{_write_prefix(self.version)}-{self._n_writes:03d}-{uuid.uuid4().hex[:12]}"
        path = f"{self._state_dir}/{table.name}/{name}"
        sort_columns = [
            column for column in (table.partition_by, table.lookup) if column
        ]
        with step(f"write {table.name}"):
            df = df.select(
                *(F.col(column.name).cast(column.type) for column in table.fields)
            )
            if table.partition_by is None:
                (
                    df.sortWithinPartitions(sort_columns) if sort_columns else df
                ).write.options(**COMPACT_WRITE_OPTIONS).parquet(path)
                return [name]
            # File creation dominates the cost of a small write, so spread even small writes across tasks.
            with unless_configured(self.spark, _MIN_TASK_SIZE, "1KB"):
                sorted_df = (
                    df if gathered else rebalance_by_date(df, table)
                ).sortWithinPartitions(sort_columns)
                sorted_df.write.options(**COMPACT_WRITE_OPTIONS).parquet(
                    path, partitionBy=table.partition_by
                )
        return [
            f"{name}/{partition}" for partition in files.list_names(self.spark, path)
        ]


class StateFolder:
    """The directory that stores the jobs' tables. Supports one writer at a time and concurrent readers.

    Args:
        path: the state directory; defaults to a new one under the cluster's shared checkpoint directory.
        input_dir: a directory of input tables. Missing tables are read from their last known paths.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, input_dir: str | None = None
    ):
        self.spark = spark
        self.path = (path or new_scratch_path(spark, "state")).rstrip("/")
        self._inputs = list_table_paths(spark, input_dir) if input_dir else {}

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the tables at `version`, or at the latest version by default."""
        return Snapshot(self.spark, self.path, self._load_manifest(version))

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def commits(self) -> DataFrame:
        """Return a streaming DataFrame with no columns and one row per commit."""
        manifest_dir = f"{self.path}/{_MANIFESTS}"
        files.make_folder(self.spark, manifest_dir)
        return self.spark.readStream.text(
            files.escape_glob(manifest_dir), wholetext=True
        ).select()

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically when the block exits without an error."""
        manifest = self._load_manifest()
        manifest.version += 1
        initial_manifest = asdict(manifest)
        yield Transaction(self.spark, self.path, manifest)
        if asdict(manifest) == initial_manifest:
            return
        name = _manifest_name(manifest.version)
        manifest_json = json.dumps(asdict(manifest), indent=1)
        try:
            files.write_text_atomically(
                self.spark, f"{self.path}/{_MANIFESTS}", name, manifest_json
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another run changed {self.path} first; run again"
            ) from error

    def _load_manifest(self, version: int | None = None) -> _Manifest:
        manifest_dir = f"{self.path}/{_MANIFESTS}"
        if version is None:
            manifest_path = files.find_last_match(self.spark, manifest_dir, "*.json")
        else:
            manifest_path = (
                f"{manifest_dir}/{_manifest_name(version)}" if version else None
            )
        if manifest_path is None:
            return _Manifest(dict(self._inputs))
        raw_manifest = json.loads(files.read_text(self.spark, manifest_path))
        pinned_inputs = raw_manifest.get("pinned_inputs", {})
        return _Manifest(
            inputs=raw_manifest["inputs"] | self._inputs | pinned_inputs,
            version=raw_manifest["version"],
            tables={
                name: _TableManifest(**entry)
                for name, entry in raw_manifest["tables"].items()
            },
            marks=raw_manifest["marks"],
            pinned_inputs=pinned_inputs,
        )


def open_tables(spark: SparkSession, folder: str) -> Snapshot:
    """Return the latest snapshot of a state directory, or a snapshot of a plain input directory."""
    if files.exists(spark, f"{folder}/{_MANIFESTS}"):
        return StateFolder(spark, folder).snapshot()
    return Snapshot(spark, None, _Manifest(list_table_paths(spark, folder)))


def rebalance_by_date(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance by the partition date to avoid small files, splitting dates too large for one task."""
    return df.hint("rebalance", table.partition_by)


def upsert_rows(base_df: DataFrame, updates_df: DataFrame, table: Table) -> DataFrame:
    """Return `base_df` with `updates_df` upserted on the table's key."""
    updates_df = updates_df.select(table.columns)
    join_condition = [
        F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in table.key
    ]
    new_df = prevent_broadcast_if_large(updates_df.alias("new"), BROADCAST_KEYS)
    return (
        base_df.alias("old")
        .join(new_df, join_condition, "left_anti")
        .unionByName(updates_df)
    )


def _get_latest_records(patches_df: DataFrame, table: Table) -> DataFrame:
    window = Window.partitionBy(*table.key).orderBy(F.desc(_WRITE))
    return patches_df.withColumn("age", F.row_number().over(window)).filter("age = 1")


def _highest(table: Table, df: DataFrame) -> int | None:
    return df.agg(F.max(*table.key)).first()[0]


def _is_partition_in_range(folder: str, first: date | None, last: date | None) -> bool:
    return (
        (first or date.min)
        <= date.fromisoformat(folder.rpartition("=")[2])
        <= (last or date.max)
    )


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()


def _write_prefix(version: int) -> str:
    return f"{_WRITE}={version:010d}"


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
