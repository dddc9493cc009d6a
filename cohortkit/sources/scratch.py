"""Scratch storage for intermediate results, accessible to all executors."""

import io
import tempfile
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHIPPED_APP_IDS: set[str] = set()
_SHIPPING_LOCK = threading.Lock()


def scratch_folder(spark: SparkSession) -> Location:
    """An unused folder below the cluster's shared ``spark.checkpoint.dir``."""
    shared_dir = _shared_folder(spark)
    return (
        shared_dir / f"cohortkit-{spark.sparkContext.applicationId}" / uuid.uuid4().hex
    )


def application_folders(spark: SparkSession) -> list[Location]:
    """List the scratch directories of the current and previous Spark applications."""
    shared_dir = _shared_folder(spark)
    return [shared_dir / name for name in shared_dir.glob("cohortkit-*")]


def _shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortkit-"))
        shared_dir = sc.getCheckpointDir()
    return Location(spark, shared_dir)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back to avoid recomputation.

    Like ``checkpoint()``, this truncates lineage and survives executor loss. It also enables
    column pruning downstream and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_folder(spark).path
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors so that it only needs to be installed on the driver.

    Skipped when running from an archive, which has already been distributed via ``--py-files``.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _SHIPPING_LOCK:
        if sc.applicationId in _SHIPPED_APP_IDS or not package_dir.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        zip_file = scratch_folder(spark) / "cohortkit-sources.zip"
        zip_file.create_bytes(buffer.getvalue())
        sc.addPyFile(zip_file.path)
        _SHIPPED_APP_IDS.add(sc.applicationId)
