"""Parquet tables under one root directory, updated in atomic batches.

A batch writes to ``<table>/batch=<id>`` in each table it modifies, then creates the commit marker
``_commits/<id>``. Readers ignore uncommitted batches, so data and metadata become visible together
and a job that fails midway needs no recovery. Files are never overwritten or deleted.

Commits are serialized: the n-th must first claim the slot ``_turns/<n>``, which only one job can.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from enum import Enum, auto
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from brewlake.errors import ConcurrentWriteError
from brewlake.session import map_concurrently
from brewlake.sources.folders import Folder
from brewlake.sources.scratch import ScratchFolder
from brewlake.sources.sizes import has_small_input, input_bytes, repartition_small_input

log = logging.getLogger(__name__)

# Batches from this job replace the partitions they write, regardless of the table's write mode.
REPAIR = "repair"

# Target input size for each compaction task, which merges its small files into one.
COMPACTION_TARGET_BYTES = 64 * 1024**2

_COMPACTION = "compaction"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class WriteMode(Enum):
    """How a new batch affects a table's existing data."""

    APPEND = auto()
    REPLACE_TABLE = auto()
    REPLACE_PARTITIONS = auto()


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: path within the lake, columns with their SQL types, and file layout.

    The ``partition_by`` columns come last. Files are sorted by ``sort_by``. ``on_commit`` is called
    after each commit that modifies the table. ``compression`` overrides the session's codec.
    """

    path: str
    columns: Mapping[str, str]
    mode: WriteMode = WriteMode.APPEND
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    on_commit: Callable[[Lake], None] | None = None
    compression: str | None = None


class Lake:
    """The tables under ``root``, which must be accessible from every executor."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known_commits: frozenset[str] | None = None
        self._catching_up = Lock()
        # By default, partition discovery launches one task per date directory.
        if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
            spark.conf.set(
                _LISTING_PARALLELISM_KEY, 2 * spark.sparkContext.defaultParallelism
            )

    def exists(self, table: Table) -> bool:
        """Return whether any committed batch has created or modified the table."""
        return bool(self._batches(table))

    def read(self, table: Table, skip_unreadable: bool = False) -> DataFrame:
        """Read the current snapshot; empty if the table is missing. Later commits are not seen."""
        return self._load(table, self.version(table), skip_unreadable)

    def version(self, table: Table) -> list[str]:
        """Return the batch IDs in the table's current snapshot, oldest first."""
        compacted, uncompacted = self._current_batches(table)
        return [*compacted, *uncompacted]

    def as_sql(self, table: Table) -> str:
        """Return a SQL query equivalent to ``read`` that any session can run."""
        batch_ids = self.version(table)
        if self._scan(table, batch_ids) is None:
            return _empty_table_sql(table)
        base = Folder(self.spark, f"{self.root}/{table.path}")
        subdirs = (
            path.removeprefix(f"{base.path}/")
            for path in self._folders(table, batch_ids)
        )
        path = f"{base.qualified}/{{{','.join(subdirs)}}}".replace("`", "``")
        escaped_base = base.qualified.replace("'", "\\'")
        return f"SELECT {', '.join(table.columns)} FROM parquet.`{path}` WITH (basePath '{escaped_base}')"

    @contextmanager
    def batch(self, job: str) -> Iterator[Batch]:
        """Open a batch and commit it if the block exits without an error.

        The commit fails if another batch has modified one of its tables since the block began, so
        read any data that the writes depend on inside the block.
        """
        base_commits = self._commits()
        run_number = 1 + sum(f"-{job}-" in commit_id for commit_id in base_commits)
        batch = Batch(
            self,
            f"{len(base_commits) + 1:010d}-{job}-{uuid.uuid4().hex[:8]}",
            run_number,
        )
        try:
            yield batch
            self._commit(batch, base_commits)
        finally:
            batch.scratch.discard()
        for callback in {table.on_commit for table in batch.tables if table.on_commit}:
            callback(self)

    def compact(self, table: Table) -> None:
        """Compact the batches since the last compaction into one batch that supersedes them."""
        with self.batch(_COMPACTION) as batch:
            _, uncompacted = self._current_batches(table)
            if len(uncompacted) > 1:
                df = self._load(table, uncompacted)
                if len(table.partition_by) == 1 and not has_small_input(df):
                    self._merge_partitions(table, uncompacted, batch.create(table))
                else:
                    batch.write(table, df)

    def replaced_folders(self, table: Table) -> list[str]:
        """List superseded batch directories, which new readers skip and retention may delete."""
        current = set(self.version(table))
        latest = max(current, default="")
        older = (
            batch
            for batch in self._batches(table)
            if batch < latest and REPAIR not in batch
        )
        return [self._folder(table, batch) for batch in older if batch not in current]

    def folder(self, table: Table) -> str:
        """Return the directory of the table's latest batch."""
        return self._folder(table, self._batches(table)[-1])

    def _merge_partitions(
        self, table: Table, batch_ids: list[str], output_dir: str
    ) -> None:
        """Compact each partition's files. The data is already partitioned, so no shuffle occurs."""
        partition_paths: dict[str, list[str]] = {}
        prefix = f"{table.partition_by[0]}="
        for folder in self._folders(table, batch_ids):
            parent, _, basename = folder.rpartition("/")
            is_partition = basename.startswith(prefix)
            for name in (
                [basename] if is_partition else Folder(self.spark, folder).names()
            ):
                if name.startswith(prefix):
                    path = f"{parent if is_partition else folder}/{name}"
                    partition_paths.setdefault(name, []).append(path)
        data_columns = (
            name for name in table.columns if name not in table.partition_by
        )
        schema = ", ".join(f"{name} {table.columns[name]}" for name in data_columns)

        def compact_partition(partition: str) -> None:
            df = self.spark.read.schema(schema).parquet(*partition_paths[partition])
            num_files = min(
                math.ceil(input_bytes(df) / COMPACTION_TARGET_BYTES),
                len(df.inputFiles()),
            )
            df = df.coalesce(max(num_files, 1))
            df = df.sortWithinPartitions(*table.sort_by) if table.sort_by else df
            df.write.parquet(f"{output_dir}/{partition}", compression=table.compression)

        map_concurrently(
            self.spark,
            partition_paths,
            compact_partition,
            self.spark.sparkContext.defaultParallelism,
        )

    def _commit(self, batch: Batch, base_commits: frozenset[str]) -> None:
        while batch.tables and batch.id not in (commits := self._commits()):
            concurrent_commits = commits - base_commits
            for table in batch.tables if concurrent_commits else ():
                if concurrent_commits.intersection(self._batches(table)):
                    raise ConcurrentWriteError(
                        f"{table.path} was changed by another job"
                    )
            commit_slot = self._turn(len(commits) + 1)
            commit_slot.claim(batch.id)
            if commit_slot.holder() is None:
                raise OSError(f"cannot create {commit_slot.path}")
        if batch.tables:
            log.info(
                "committed %s to %s",
                batch.id,
                sorted(table.path for table in batch.tables),
            )

    def _commits(self) -> frozenset[str]:
        """Return committed batch IDs. Markers are listed once; later calls poll the next slot.

        Any caller that finds a claimed slot writes its marker, in case the owner failed to do so.
        """
        markers = Folder(self.spark, f"{self.root}/_commits")
        with self._catching_up:
            if self._known_commits is None:
                self._known_commits = frozenset(markers.names())
            while batch_id := self._turn(len(self._known_commits) + 1).holder():
                if batch_id in self._known_commits:
                    raise OSError(f"the listing of {markers.path} lacks a marker")
                markers.mark(batch_id)
                self._known_commits |= {batch_id}
            return self._known_commits

    def _turn(self, commit_number: int) -> Folder:
        return Folder(self.spark, f"{self.root}/_turns/{commit_number:010d}")

    def _folder(self, table: Table, batch_id: str) -> str:
        return f"{self.root}/{table.path}/batch={batch_id}"

    def _batches(self, table: Table) -> list[str]:
        batch_dirs = Folder(self.spark, f"{self.root}/{table.path}").names()
        committed = self._commits() if batch_dirs else frozenset()
        return sorted(
            committed.intersection(name.removeprefix("batch=") for name in batch_dirs)
        )

    def _current_batches(self, table: Table) -> tuple[list[str], list[str]]:
        """Return the active batch IDs as (compactions, batches since the last compaction)."""
        batch_ids = self._batches(table)
        if table.mode is WriteMode.REPLACE_TABLE:
            return [], batch_ids[-1:]
        compacted = [batch for batch in batch_ids if _COMPACTION in batch]
        last_compaction = max(compacted, default="")
        return compacted, [batch for batch in batch_ids if batch > last_compaction]

    def _folders(self, table: Table, batch_ids: list[str]) -> list[str]:
        """Return the batches' directories, excluding partitions replaced by a later batch."""
        overwrite_ids = batch_ids
        if table.mode is not WriteMode.REPLACE_PARTITIONS:
            all_ids = self._batches(table) if batch_ids and table.partition_by else ()
            overwrite_ids = [
                batch for batch in all_ids if REPAIR in batch and batch <= batch_ids[-1]
            ]

        @cache
        def list_partitions(batch: str) -> list[str]:
            return [
                n
                for n in Folder(self.spark, self._folder(table, batch)).names()
                if "=" in n
            ]

        last_overwrite = {
            name: batch for batch in overwrite_ids for name in list_partitions(batch)
        }
        folders = []
        for batch in batch_ids:
            folder, partitions = self._folder(table, batch), (
                list_partitions(batch) if overwrite_ids else []
            )
            active = [
                name for name in partitions if last_overwrite.get(name, batch) <= batch
            ]
            folders += (
                [folder]
                if active == partitions
                else [f"{folder}/{name}" for name in active]
            )
        return folders

    def _load(
        self, table: Table, batch_ids: list[str], skip_unreadable: bool = False
    ) -> DataFrame:
        df = self._scan(table, batch_ids, skip_unreadable)
        # The optimizer recognizes the fallback as an empty relation and eliminates joins with it.
        return self.spark.sql(_empty_table_sql(table)) if df is None else df

    def _scan(
        self, table: Table, batch_ids: list[str], skip_unreadable: bool = False
    ) -> DataFrame | None:
        """Read the given batches, or return None if they have no files."""
        if not (folders := self._folders(table, batch_ids)):
            return None
        schema = ", ".join(f"{name} {dtype}" for name, dtype in table.columns.items())
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table.path}"
        )
        reader = reader.options(
            ignoreCorruptFiles=skip_unreadable, ignoreMissingFiles=skip_unreadable
        )
        df = reader.parquet(*folders)
        return df.drop("batch") if input_bytes(df) > 0 else None


class Batch:
    """The writes of a single job run. Different tables may be written from different threads.

    ``run`` is the 1-based run number: the job's previously committed runs plus this one.
    """

    def __init__(self, lake: Lake, batch_id: str, run_number: int):
        self.lake = lake
        self.id = batch_id
        self.run = run_number
        self.tables: set[Table] = set()
        self.scratch = ScratchFolder(lake.spark)

    def stage(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize ``rows`` for reuse in this batch. The copy is deleted when the batch ends."""
        return self.scratch.keep(rows, compression)

    def create(self, table: Table) -> str:
        """Register the table in this batch without writing rows and return its output directory."""
        folder = Folder(self.lake.spark, self.lake._folder(table, self.id))
        folder.create()
        self.tables.add(table)
        return folder.path

    def unread(self, table: Table, consumer: str) -> DataFrame:
        """Incrementally read the rows added since the last committed call by ``consumer``.

        After a compaction, rows from the newly compacted batches are delivered again.
        """
        lake = self.lake
        checkpoint = Table(
            f"_read/{consumer}/{table.path}", {}, WriteMode.REPLACE_TABLE
        )
        last_read = (
            Folder(lake.spark, lake.folder(checkpoint)).names()[0]
            if lake.exists(checkpoint)
            else ""
        )
        if new_batch_ids := [
            batch for batch in lake.version(table) if batch > last_read
        ]:
            Folder(lake.spark, self.create(checkpoint)).mark(new_batch_ids[-1])
        return lake._load(table, new_batch_ids)

    def write(
        self, table: Table, rows: DataFrame, is_prepartitioned: bool = False
    ) -> None:
        """Write ``rows`` using the table's schema. A batch writes each table at most once.

        Rows are shuffled by the partition columns unless ``is_prepartitioned`` is set.
        """
        columns = table.columns.items()
        rows = rows.selectExpr(
            *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns)
        )
        if table.partition_by and not is_prepartitioned:
            # Rebalancing keeps the file count per partition low and splits skewed partitions.
            if has_small_input(rows):
                rows = repartition_small_input(rows, *table.partition_by)
            else:
                rows = rows.hint("rebalance", *table.partition_by)
        if sort_columns := (*table.partition_by, *table.sort_by):
            rows = rows.sortWithinPartitions(*sort_columns)
        folder = self.lake._folder(table, self.id)
        rows.write.partitionBy(*table.partition_by).parquet(
            folder, compression=table.compression
        )
        self.tables.add(table)

    def written(self, table: Table) -> DataFrame:
        """Return the rows that this batch wrote to the table."""
        return self.lake._load(table, [self.id] if table in self.tables else [])


def _empty_table_sql(table: Table) -> str:
    nulls = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    )
    return f"SELECT {nulls} WHERE false"
