"""Versioned Parquet output tables with atomic commits.

Overwriting a Parquet directory deletes it first, so a failed job leaves readers with no data.
Instead, each write goes to a new directory and is committed by a small version file that
lists the table's data directories. A failure at any point leaves the previous version intact,
and a job can read the table it is overwriting. Each table supports one writer at a time.

Data is never deleted here: :meth:`Table.retired_folders` lists paths that are safe to clean up.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit.functions.clock import day_of
from cohortkit.functions.columns import holds
from cohortkit.operators.merge import upsert
from cohortkit.period import ALL_TIME, Period
from cohortkit.session import parallel_listing, small_read_partitions, parallel_writes
from cohortkit.sources.location import Location
from cohortkit.sources.parquet import BucketSpec, indexed_writer
from cohortkit.sources.scratch import materialize

# Predicate on a mapping of partition column names to string values (None for null).
PartitionFilter = Callable[[dict[str, str | None]], bool]

# The writer's source offset, as any JSON-serializable value.
Progress = str | int | dict | None

MONTH = "month"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _all_partitions(partition: dict) -> bool:
    return True


def _no_partitions(partition: dict) -> bool:
    return False


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _parse_partition_path(folder: str) -> dict[str, str | None]:
    pairs = (segment.split("=", 1) for segment in folder.split("/")[1:])
    return {
        name: None if value == _NULL_PARTITION else unquote(value)
        for name, value in pairs
    }


def _exact_partition_filter(values: dict) -> PartitionFilter:
    expected = {name: str(value) for name, value in values.items()}
    return lambda partition: partition == expected


def among(rows: DataFrame, column: str) -> PartitionFilter:
    """Build a partition filter from the distinct values of ``column``, collected to the driver."""
    values = {
        value
        for (value,) in rows.select(F.col(column).cast("string")).distinct().collect()
    }
    return lambda partition: partition[column] in values


def date_partition_filter(column: str, period: Period) -> PartitionFilter:
    """Build a filter for partitions whose date in ``column`` is within the period."""
    return lambda partition: bool(partition[column]) and (
        date.fromisoformat(partition[column]) in period
    )


def month_partition_filter(period: Period) -> PartitionFilter:
    """Build a filter for monthly partitions that overlap the period."""
    return date_partition_filter(
        MONTH, Period(period.first and period.first.replace(day=1), period.last)
    )


@dataclass(frozen=True)
class _Version:
    """Table metadata stored in a version file. ``complete`` is set after the first full build."""

    number: int = 0
    schema: dict | None = None
    partition_by: Sequence[str] = ()
    month_of: str | None = None
    buckets: Sequence | None = None
    folders: Sequence[str] = ()
    progress: Progress = None
    complete: bool = False

    def without(self, predicate: PartitionFilter) -> list[str]:
        return [
            folder
            for folder in self.folders
            if not predicate(_parse_partition_path(folder))
        ]


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table. Write methods return the table so ``.read()`` can be chained.

    ``partition_by`` lists the partition columns. For tables too small for daily partitions,
    ``month_of`` names a date or timestamp column: rows are partitioned by its month and sorted
    by its value. ``buckets`` suits tables that are written in full and then joined to each
    other. The ``screen`` transform is applied to all rows before they are written.
    """

    location: Location
    partition_by: tuple[str, ...] = ()
    month_of: str | None = None
    buckets: BucketSpec | None = None
    screen: Callable[[DataFrame], DataFrame] = _identity

    def version(self) -> int:
        """Return the latest version number, using binary search because streams commit often."""
        upper = 1
        while not self._is_unpublished(upper):
            upper *= 2
        return bisect_left(
            range(1, upper), True, lo=upper // 2, key=self._is_unpublished
        )

    def exists(self) -> bool:
        return not self._is_unpublished(1)

    def is_complete(self) -> bool:
        return self._current().complete

    def progress(self) -> Progress:
        """Return the writer's source offset, which is committed atomically with the data."""
        return self._current().progress

    def columns(self) -> list[str]:
        return StructType.fromJson(self._current().schema).names

    def as_stored(self) -> Table:
        """Return the table with its last committed layout, for rewriting another job's table."""
        current = self._current()
        buckets = current.buckets and BucketSpec(*current.buckets)
        layout = {
            "partition_by": tuple(current.partition_by),
            "month_of": current.month_of,
        }
        return dataclasses.replace(self, **layout, buckets=buckets)

    def partitions(self) -> list[dict[str, str | None]]:
        return [_parse_partition_path(folder) for folder in self._current().folders]

    def partitions_of(self, rows: DataFrame) -> PartitionFilter:
        """Build a filter for the partitions ``rows`` belong to; collects one row per partition."""
        rows, partition_cols = self._with_levels(rows)
        values = F.array(*(F.col(column).cast("string") for column in partition_cols))
        partition_keys = {
            tuple(row[0]) for row in rows.select(values).distinct().collect()
        }
        return lambda partition: tuple(partition.values()) in partition_keys

    def read(self, predicate: PartitionFilter = _all_partitions) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        current = self._current()
        if not current.number:
            raise FileNotFoundError(f"No table has been published at {self.location}")
        return self._scan(
            current,
            [
                name
                for name in current.folders
                if predicate(_parse_partition_path(name))
            ],
        )

    def read_partition(self, **values: date | int | str) -> DataFrame:
        """Read a partition written by :meth:`replace_partition`, without its partition columns."""
        return self.read(_exact_partition_filter(values)).drop(*values)

    def read_or(self, fallback: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if fully built; otherwise compute it from raw inputs with ``fallback``."""
        return self.read() if self.is_complete() else fallback()

    def read_like(
        self, rows: DataFrame, predicate: PartitionFilter = _all_partitions
    ) -> DataFrame:
        """Read the table if it exists, or return an empty DataFrame with the schema of ``rows``."""
        return self.read(predicate) if self.exists() else rows.limit(0)

    def overwrite(self, rows: DataFrame, progress: Progress = None) -> Table:
        return self.replace(rows, _all_partitions, progress, complete=True)

    def append(self, rows: DataFrame, progress: Progress = None) -> Table:
        return self.replace(rows, _no_partitions, progress)

    def upsert(self, rows: DataFrame, key: list[str]) -> Table:
        """Insert rows, replacing existing rows with the same key.

        Only the affected partitions are rewritten, so the key must determine the partition.
        """
        if not self.exists():
            return self.overwrite(rows)
        rows = materialize(rows)
        is_affected = (
            self.partitions_of(rows)
            if self.partition_by or self.month_of
            else _all_partitions
        )
        return self.replace(upsert(self.read(is_affected), rows, key), is_affected)

    def rewrite(
        self, row_filter: Callable[[DataFrame], DataFrame], rebalance: bool = True
    ) -> Table:
        """Reapply ``screen`` to partitions with rows matching ``row_filter``, keeping the layout.

        Stored rows are already grouped by partition, so ``rebalance`` is only needed if ``screen``
        shuffles them. Without it, each task rewrites the files it read.
        """
        table = self.as_stored()
        is_affected = table.partitions_of(row_filter(table.read()))
        if any(map(is_affected, table.partitions())):
            current = table._current()
            rows = table.read(is_affected)
            with small_read_partitions(self.location.spark):
                table._add(current, rows, current.without(is_affected), None, rebalance)
        return table

    def replace(
        self,
        rows: DataFrame,
        predicate: PartitionFilter,
        progress: Progress = None,
        complete: bool = False,
    ) -> Table:
        """Atomically add the rows and drop the existing partitions matching ``predicate``."""
        current = self._current()
        retained_folders = self._kept(current, predicate, rows.schema)
        current = dataclasses.replace(current, complete=current.complete or complete)
        return self._add(current, rows, retained_folders, progress)

    def replace_partition(self, rows: DataFrame, **values: date | int) -> Table:
        """Overwrite a single static partition, such as a run date, without a shuffle."""
        current = self._current()
        schema = rows.withColumns(
            {name: F.lit(value) for name, value in values.items()}
        ).schema
        retained_folders = self._kept(current, _exact_partition_filter(values), schema)
        folder = "/".join(
            [
                _new_write_folder(current),
                *(f"{name}={value}" for name, value in values.items()),
            ]
        )
        indexed_writer(self.screen(rows)).parquet(
            (self.location / "data" / folder).path
        )
        return self._publish(
            current,
            schema=schema.jsonValue(),
            partition_by=list(values),
            folders=[*retained_folders, folder],
        )

    def replace_days(self, rows: DataFrame, day: str, period: Period) -> Table:
        """Overwrite the period with the ``rows`` within it. Days with no new rows are cleared."""
        if period == ALL_TIME:
            return self.overwrite(rows)
        rows = rows.filter(period.covers(day))
        if day in self.partition_by:
            return self.replace(rows, date_partition_filter(day, period))
        is_affected = (
            month_partition_filter(period) if self.month_of == day else _all_partitions
        )
        retained_df = self.read_like(rows, is_affected).filter(
            ~holds(period.covers(day))
        )
        return self.replace(rows.unionByName(retained_df), is_affected)

    def drop_partitions(self, predicate: PartitionFilter) -> Table:
        current = self._current()
        retained = current.without(predicate)
        return (
            self._publish(current, folders=retained)
            if len(retained) < len(current.folders)
            else self
        )

    def retired_folders(self) -> list[str]:
        """List the paths of replaced, dropped and orphaned data, excluding in-progress writes."""
        current = self._current()
        data_dir = self.location / "data"
        active_folders = set(current.folders)
        depths = {folder.split("/")[0]: folder.count("/") for folder in active_folders}
        writes = [
            name
            for name in data_dir.glob("write=*")
            if name < _write_folder_prefix(current.number + 1)
        ]
        folders = (
            f
            for name in writes
            for f in data_dir.glob(name + "/*=*" * depths.get(name, 0))
        )
        return [
            (data_dir / folder).path
            for folder in folders
            if folder not in active_folders
        ]

    def _version_file(self, number: int) -> Location:
        return self.location / "versions" / f"{number:010d}.json"

    def _is_unpublished(self, number: int) -> bool:
        return not self._version_file(number).exists()

    def _current(self) -> _Version:
        if version := self.version():
            return _Version(**json.loads(self._version_file(version).read_text()))
        return _Version()

    def _add(
        self,
        current: _Version,
        rows: DataFrame,
        kept: list[str],
        progress: Progress,
        rebalance: bool = True,
    ) -> Table:
        return self._publish(
            current,
            schema=rows.schema.jsonValue(),
            partition_by=self.partition_by,
            month_of=self.month_of,
            buckets=self.buckets,
            folders=kept + self._write(rows, _new_write_folder(current), rebalance),
            progress=current.progress if progress is None else progress,
        )

    def _publish(self, current: _Version, **changes) -> Table:
        next_version = dataclasses.replace(
            current, number=current.number + 1, **changes
        )
        self._version_file(next_version.number).create_text(
            json.dumps(dataclasses.asdict(next_version))
        )
        return self

    def _kept(
        self, current: _Version, predicate: PartitionFilter, schema: StructType
    ) -> list[str]:
        """Return the directories not matching ``predicate``; raise if their schema differs."""
        if retained_folders := current.without(predicate):
            stored_schema = StructType.fromJson(current.schema).simpleString()
            if stored_schema != schema.simpleString():
                raise ValueError(
                    f"{self.location} holds {stored_schema}, not {schema.simpleString()}"
                )
        return retained_folders

    def _scan(self, current: _Version, folders: Sequence[str]) -> DataFrame:
        spark = self.location.spark
        data_dir = self.location / "data"
        schema = StructType.fromJson(current.schema)
        if current.buckets and len(folders) == len(current.folders) == 1:
            return BucketSpec(*current.buckets).read(
                spark, (data_dir / folders[0]).uri(), schema
            )
        with parallel_listing(spark):
            reader = spark.read.schema(schema).option("basePath", data_dir.path)
            return reader.parquet(*((data_dir / name).path for name in folders)).select(
                *schema.names
            )

    def _with_levels(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add the month column if needed; return the DataFrame and its partition column names."""
        if not self.month_of:
            return rows, list(self.partition_by)
        month = F.trunc(day_of(self.month_of), "month")
        return rows.withColumn(MONTH, month), [*self.partition_by, MONTH]

    def _write(self, rows: DataFrame, name: str, rebalance: bool) -> list[str]:
        """Write the rows to a new directory and return the leaf directories with data files."""
        data_dir = self.location / "data"
        sort_cols = [self.month_of] if self.month_of else []
        rows, partition_cols = self._with_levels(self.screen(rows))
        if self.buckets:
            self.buckets.write(rows, (data_dir / name).uri())
            return [name]
        if not partition_cols:
            indexed_writer(rows).parquet((data_dir / name).path)
            return [name]
        # Rebalancing writes small partitions as one file and splits large ones across tasks.
        clustered_df = rows.hint("rebalance", *partition_cols) if rebalance else rows
        sorted_df = clustered_df.sortWithinPartitions(*partition_cols, *sort_cols)
        with parallel_writes(rows.sparkSession):
            indexed_writer(sorted_df).partitionBy(*partition_cols).parquet(
                (data_dir / name).path
            )
        return data_dir.glob(name + "/*=*" * len(partition_cols))


def _write_folder_prefix(version: int) -> str:
    return f"write=v{version:010d}"


def _new_write_folder(current: _Version) -> str:
    return f"{_write_folder_prefix(current.number + 1)}-{uuid.uuid4().hex[:8]}"
