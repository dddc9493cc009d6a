"""Job context providing access to raw inputs and output tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortkit.privacy.erased_ids import ErasedIds
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.location import Location
from cohortkit.sources.parquet import BucketSpec
from cohortkit.sources.scratch import scratch_folder
from cohortkit.sources.tables import Table


@dataclass(frozen=True)
class Workspace:
    """A job's inputs and outputs. Failed data quality checks raise if ``strict``, else are logged.

    Tables are stored under ``prefix`` in the output directory. Erased IDs are suppressed on write.
    """

    inputs: Inputs
    output: Location
    strict: bool = True
    prefix: str = ""

    @classmethod
    def open(
        cls, spark: SparkSession, input_dir: str, output_dir: str, strict: bool = True
    ) -> Workspace:
        return cls(Inputs(spark, input_dir), Location(spark, output_dir), strict)

    @classmethod
    def scratch(cls, spark: SparkSession, input_dir: str) -> Workspace:
        """Create an empty, non-strict workspace in scratch storage for ad hoc runs."""
        return cls(Inputs(spark, input_dir), scratch_folder(spark), strict=False)

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    @property
    def erased(self) -> ErasedIds:
        return ErasedIds(Table(self.output / "erased_ids", ("stage",)))

    def as_of(self, cutoff_date: date | None) -> Workspace:
        """Return a copy limited to input received before the cutoff, to reproduce a past run."""
        return replace(self, inputs=replace(self.inputs, arrived_before=cutoff_date))

    def table(
        self,
        name: str,
        *partition_by: str,
        month_of: str | None = None,
        buckets: BucketSpec | None = None,
    ) -> Table:
        """Return an output table. Partitioning and bucketing only need to be set for writes."""
        erasure_filter = partial(self.erased.screen, name)
        return Table(
            self.output / (self.prefix + name),
            partition_by,
            month_of,
            buckets,
            erasure_filter,
        )

    def table_names(self) -> list[str]:
        """List all committed tables, including the per-run-date tables of staged runs."""
        version_file = "versions/0000000001.json"
        patterns = ("*", "*/????-??-??/*")
        paths = (
            path
            for pattern in patterns
            for path in self.output.glob(f"{pattern}/{version_file}")
        )
        return [path.removesuffix(f"/{version_file}") for path in paths]

    def export_csv(self, df: DataFrame, name: str) -> str:
        """Write gzip CSV with headers to ``exports/<name>/<number>`` and return that path.

        Reruns use the next sequence number, so files never change while a consumer reads them.
        """
        export_dir = self.output / "exports" / name
        sequence_number = (
            max(map(int, export_dir.glob("[0-9][0-9][0-9][0-9]")), default=0) + 1
        )
        path = (export_dir / f"{sequence_number:04d}").path
        df.write.csv(
            path,
            header=True,
            compression="gzip",
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        return path
