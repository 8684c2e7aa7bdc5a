"""Parquet tables under one root folder, written with standard Spark partitioned appends.

Most tables are append-only folders, partitioned by capture day if they are large. A table whose
rows can be updated has an additional partition column::

    <root>/silver_prices/day=2025-01-31/*.parquet
    <root>/gold_facts/day=2025-01-31/revision=0/*.parquet

Overwriting a partition in place would lose data if the job failed mid-write. An updated partition
is therefore written as a new revision, which becomes visible once it is marked complete. This
module never deletes data; revisions older than a complete one can be cleaned up at any time.

A plain ``<root>/<table>.parquet`` file or folder holds the table's initial data and is read-only.
Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.columns import ACTION, INSERTED, UNCHANGED, INGESTION_TS
from forecourt.functions.times import as_utc, in_period, utc_date
from forecourt.operators.partitioning import STREAMED_PARTITIONS
from forecourt.session import FEED_DEFAULTS, apply_defaults
from forecourt.sources.files import Folder
from forecourt.sources.scratch import create_scratch_folder
from forecourt.sources.tables import LAYER_TABLES, Table

# Daily tables use ISO dates as partition names; any other table has this single partition.
UNPARTITIONED = "all"

# Metadata stored with each row: its partition, the load that wrote it and the action taken.
DAY = "day"
REVISION = "revision"
LOAD_ID = "load_id"
_METADATA_COLUMNS = {ACTION: "string", LOAD_ID: "string", DAY: "date", REVISION: "int"}
_COMPLETE = "_COMPLETE"


class LoadResult(NamedTuple):
    """The result of a table write, read back from the stored files."""

    warehouse: Warehouse
    table: Table
    load_id: str

    def written(self) -> DataFrame:
        """Return the rows written by this load."""
        df = self.warehouse.scan(self.table)
        return df.filter(F.col(LOAD_ID) == self.load_id).select(*self.table.columns)

    def table_after(self) -> DataFrame:
        """Return the full table, with the ``action`` this load took on each row."""
        action = F.when(F.col(LOAD_ID) == self.load_id, F.col(ACTION)).otherwise(
            UNCHANGED
        )
        return self.warehouse.scan(self.table).select(
            *self.table.columns, action.alias(ACTION)
        )


@dataclass
class Warehouse:
    """Tables under ``root``, layered over any ``initial`` data. ``locked`` tables reject writes."""

    spark: SparkSession
    root: str
    locked: Collection[Table] = ()
    initial: Mapping[Table, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._folder = Folder(apply_defaults(self.spark, FEED_DEFAULTS), self.root)
        self.root = self._folder.uri

    def create(self, tables: Iterable[Table] = LAYER_TABLES) -> Warehouse:
        """Create any of ``tables`` that do not exist; a new table reads as empty."""
        for table in tables:
            self._folder.make_folder(table.name)
        return self

    def trial(self, tables: Collection[Table]) -> Warehouse:
        """Create a scratch warehouse initialized with the current contents of ``tables``."""
        initial = {table: self.read(table) for table in tables}
        folder = create_scratch_folder(self.spark, "warehouse")
        return Warehouse(self.spark, folder, initial=initial).create(tables)

    def locking(self, tables: Collection[Table]) -> Warehouse:
        """Return a view of this warehouse with ``tables`` locked, to simulate a write failure."""
        return replace(self, locked=tables)

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table with its declared schema, optionally limited to ``partitions``."""
        if partitions is None or UNPARTITIONED in partitions:
            return self.scan(table).drop(*_METADATA_COLUMNS)
        if not partitions:
            return _create_empty_df(self.spark, table.columns)
        day_starts = sorted(map(datetime.fromisoformat, partitions))
        df = self.scan(table, lambda day: day in partitions).filter(
            F.col(DAY).isin([day_start.date() for day_start in day_starts])
            # The timestamp range also enables row group skipping in unpartitioned initial data.
            & in_period(INGESTION_TS, day_starts[0], day_starts[-1] + timedelta(days=1))
        )
        return df.drop(*_METADATA_COLUMNS)

    def read_period(
        self, table: Table, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Read a daily table's rows in ``[start, end)``, pruning partitions outside the range."""
        if not start and not end:
            return self.read(table)
        first = as_utc(start or datetime.min).date()
        last = as_utc(end or datetime.max).date()
        df = self.scan(table, lambda day: first.isoformat() <= day <= last.isoformat())
        day_filter = F.col(DAY).between(first.isoformat(), last.isoformat())
        return df.filter(day_filter & in_period(INGESTION_TS, start, end)).drop(
            *_METADATA_COLUMNS
        )

    def read_for_parsing(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table of JSON documents, repartitioning if needed to parse them in parallel."""
        return repartition_for_parsing(self.read(table, partitions))

    def scan(
        self,
        table: Table,
        partition_filter: Callable[[str], bool] = lambda partition: True,
    ) -> DataFrame:
        """Read the initial data and the matching written partitions, including metadata columns."""
        initial_df = self._initial(table)
        if initial_df is None and not self._folder.exists(table.name):
            raise FileNotFoundError(f"there is no table {table.name} under {self.root}")
        columns = {**table.columns, **_METADATA_COLUMNS}
        revisions = self._revisions(table, partition_filter)
        dfs = []
        if revisions:
            schema = ", ".join(map(" ".join, columns.items()))
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.root}/{table.name}"
            )
            paths = (
                f"{self.root}/{_partition_path(table, *entry)}"
                for entry in revisions.items()
            )
            dfs.append(reader.parquet(*paths))
        rewritten = [partition for partition, revision in revisions.items() if revision]
        if initial_df is not None and UNPARTITIONED not in rewritten:
            if rewritten:
                initial_df = initial_df.filter(
                    ~utc_date(INGESTION_TS).isin([*map(date.fromisoformat, rewritten)])
                )
            dfs.append(_to_storage_schema(table, initial_df))
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else _create_empty_df(self.spark, columns)
        )

    def written_days(self, table: Table) -> list[str]:
        """List the days that have a partition folder, oldest first, without reading any rows."""
        return [
            path.rpartition("=")[2]
            for path in self._folder.glob(f"{table.name}/{DAY}=*")
        ]

    def days(self, table: Table) -> list[str]:
        """List the days on which a daily table may have rows, scanning only its initial data."""
        initial_df = self._initial(table)
        initial_days = (
            () if initial_df is None else collect_partitions(table, initial_df)
        )
        return sorted({*self.written_days(table), *initial_days})

    def file_pattern(self, table: Table) -> str:
        """Return a glob matching the files that a read of an append-only table would open."""
        if table.revisable:
            raise ValueError(
                f"{table.name} can be rewritten, so its files are not its content"
            )
        return f"{self.root}/{{{table.name}.parquet,{_partition_path(table, '*', 0)}}}"

    def append(
        self, table: Table, df: DataFrame, load_id: str | None = None
    ) -> LoadResult:
        """Append ``df`` to the table. Appends that share a ``load_id`` form a single load."""
        return self._write(
            table, df, self._revisions(table), load_id or generate_load_id()
        )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str] = (UNPARTITIONED,),
        num_tasks: int | None = None,
    ) -> LoadResult:
        """Replace ``partitions`` with the rows of ``df``, which may itself read from them.

        Each partition is replaced atomically, so a failure leaves either its old or its new
        contents. If ``num_tasks`` is set, a sorted table is range-partitioned evenly across that
        many tasks, which requires a second pass over ``df``.
        """
        if (
            partitions
            and not table.revisable
            or not table.daily
            and set(partitions) - {UNPARTITIONED}
        ):
            raise ValueError(
                f"{', '.join(partitions)} of {table.name} cannot be replaced"
            )
        if table.daily and UNPARTITIONED in partitions:
            partitions = self.days(table)
        revisions = self._revisions(table)
        for partition in partitions:
            revisions[partition] = revisions.get(partition, 0) + 1
            while self._folder.exists(
                _partition_path(table, partition, revisions[partition])
            ):
                revisions[partition] += 1
        result = self._write(table, df, revisions, generate_load_id(), num_tasks)
        for partition in partitions:
            self._folder.touch(
                f"{_partition_path(table, partition, revisions[partition])}/{_COMPLETE}"
            )
        return result

    def _initial(self, table: Table) -> DataFrame | None:
        if table in self.initial or not self._folder.exists(f"{table.name}.parquet"):
            return self.initial.get(table)
        reader = self.spark.read.schema(table.ddl)
        return reader.parquet(f"{self.root}/{table.name}.parquet").selectExpr(
            *table.columns
        )

    def _revisions(
        self,
        table: Table,
        partition_filter: Callable[[str], bool] = lambda partition: True,
    ) -> dict[str, int]:
        """Return each written partition's current revision: the highest complete one, or else 0."""
        candidates = []
        for path in self._folder.glob(_partition_path(table, "*", "*")):
            spec = dict(segment.split("=") for segment in path.split("/")[1:])
            candidates.append(
                (int(spec.get(REVISION, 0)), spec.get(DAY, UNPARTITIONED), path)
            )
        current: dict[str, int] = {}
        for revision, partition, path in sorted(candidates, reverse=True):
            if partition not in current and partition_filter(partition):
                if revision == 0 or self._folder.exists(f"{path}/{_COMPLETE}"):
                    current[partition] = revision
        return current

    def _write(
        self,
        table: Table,
        df: DataFrame,
        revisions: Mapping[str, int],
        load_id: str,
        num_tasks: int | None = None,
    ) -> LoadResult:
        if table in self.locked:
            raise PermissionError(f"{table.name} is locked against writes")
        action = F.col(ACTION) if ACTION in df.columns else F.lit(INSERTED)
        typed_cols = (
            F.col(name).cast(data_type) for name, data_type in table.columns.items()
        )
        partition_cols = _partition_values(table, revisions)
        df = df.select(*typed_cols, action.alias(ACTION)).withColumns(partition_cols)
        if table.sort_by:
            df = _repartition_for_write(table, df, num_tasks).sortWithinPartitions(
                *partition_cols, *table.sort_by
            )
        df = df.withColumn(LOAD_ID, F.lit(load_id))
        # A unique attempt ID keeps this write from committing files left behind by a crashed one.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").partitionBy(*partition_cols).parquet(
            f"{self.root}/{table.name}"
        )
        return LoadResult(self, table, load_id)


def generate_load_id() -> str:
    """Generate a unique ID for the rows written by one job run."""
    return uuid.uuid4().hex


def repartition_for_parsing(documents: DataFrame) -> DataFrame:
    """Repartition newly read JSON documents across all cores if there are too few input splits.

    Documents compress about 20:1, so even one small file can take minutes to parse.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    has_enough_partitions = documents.rdd.getNumPartitions() * 2 > parallelism
    return documents if has_enough_partitions else documents.repartition(parallelism)


def partition_expr(table: Table) -> Column:
    """Return an expression for the partition of ``table`` that a row belongs to."""
    return (
        utc_date(INGESTION_TS).cast("string") if table.daily else F.lit(UNPARTITIONED)
    )


def collect_partitions(table: Table, df: DataFrame) -> list[str]:
    """Collect the partitions of ``table`` that ``df`` has rows for, at most one per day."""
    partition_col = utc_date(INGESTION_TS) if table.daily else F.lit(UNPARTITIONED)
    return sorted(str(row[0]) for row in df.select(partition_col).distinct().collect())


def _partition_path(table: Table, partition: str, revision: int | str) -> str:
    day = f"/{DAY}={partition}" if table.daily else ""
    return (
        f"{table.name}{day}/{REVISION}={revision}"
        if table.revisable
        else table.name + day
    )


def _partition_values(table: Table, revisions: Mapping[str, int]) -> dict[str, Column]:
    values = {DAY: utc_date(INGESTION_TS)} if table.daily else {}
    if table.revisable:
        map_args = [
            F.lit(value) for entry in revisions.items() if entry[1] for value in entry
        ]
        values[REVISION] = (
            F.zeroifnull(F.create_map(*map_args)[partition_expr(table)])
            if map_args
            else F.lit(0)
        )
    return values


def _repartition_for_write(
    table: Table, df: DataFrame, num_tasks: int | None
) -> DataFrame:
    if num_tasks:
        return df.repartitionByRange(
            num_tasks, *([DAY] if table.daily else []), *table.sort_by
        )
    # Rebalancing coalesces a small daily partition into one file and splits a large one over tasks.
    return df.hint("rebalance", *([STREAMED_PARTITIONS, DAY] if table.daily else []))


def _to_storage_schema(table: Table, initial_df: DataFrame) -> DataFrame:
    null_metadata = (f"string(NULL) AS {name}" for name in (ACTION, LOAD_ID))
    day = utc_date(INGESTION_TS) if table.daily else F.lit(None).cast("date")
    return initial_df.selectExpr("*", *null_metadata, f"0 AS {REVISION}").withColumn(
        DAY, day
    )


def _create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)
