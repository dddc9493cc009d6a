"""Suppression list that prevents jobs from reintroducing erased users, devices and phones.

The raw inputs still contain their data, so the list is applied on every write to a table that has
an erasure rule.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.joins import union_by_name
from cohortkit.privacy.rules import STAGE_FIELDS, get_erasure_rule
from cohortkit.privacy.targets import ErasureTargets, digest, fits_broadcast
from cohortkit.sources.tables import Table

ID_KINDS = ("user_id", "email", "idfv", "idfa", "synthetic_id")


@dataclass(frozen=True)
class ErasedIds:
    """Hashed IDs stored as separate ``(stage, kind, digest)`` rows so none is exposed or linked."""

    table: Table

    def add(self, targets_by_stage: Mapping[str, ErasureTargets]) -> None:
        def hash_and_unpivot(stage: str, df: DataFrame) -> DataFrame:
            hashed_df = df.select(
                *(digest(F.col(kind)).alias(kind) for kind in df.columns)
            )
            return hashed_df.unpivot([], None, "kind", "digest").withColumn(
                "stage", F.lit(stage)
            )

        ids_df = union_by_name(
            hash_and_unpivot(stage, targets.rows)
            for stage, targets in targets_by_stage.items()
        )
        size_upper_bounds = dict.fromkeys(targets_by_stage, 0) | (
            self.table.progress() or {}
        )
        for stage, targets in targets_by_stage.items():
            size_upper_bounds[stage] += targets.size
        self.table.append(ids_df.dropna().distinct(), progress=size_upper_bounds)

    def of_stage(self, stage: str) -> ErasureTargets | None:
        """Return the hashed IDs erased by the stage so far, or ``None`` if there are none.

        The result's ``size`` is an upper bound on the number of IDs of each kind.
        """
        if not (size := (self.table.progress() or {}).get(stage)):
            return None
        id_cols = (
            F.when(F.col("kind") == kind, F.col("digest")).alias(kind)
            for kind in ID_KINDS
        )
        return ErasureTargets(
            self.table.read_partition(stage=stage).select(*id_cols), size, digested=True
        )

    def screen_shuffles(self) -> bool:
        """Return whether any stage has too many erased IDs for :meth:`screen` to broadcast."""
        return not all(map(fits_broadcast, (self.table.progress() or {}).values()))

    def screen(self, table_name: str, df: DataFrame) -> DataFrame:
        """Apply the table's erasure rules to ``df`` so it is safe to write."""
        for stage in STAGE_FIELDS if self.table.exists() else ():
            if (rule := get_erasure_rule(stage, table_name, df.columns)) and (
                erased_ids := self.of_stage(stage)
            ):
                df = rule.apply(df, erased_ids)
        return df
