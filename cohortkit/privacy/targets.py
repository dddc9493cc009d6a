"""Identifiers of the data subjects to erase, and the logic to match their rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import any_of, holds
from cohortkit.operators.joins import salted_join
from cohortkit.operators.key_filters import PUSHED_KEYS
from cohortkit.sources.scratch import materialize

# Broadcast up to this many IDs to avoid shuffling the table being erased.
BROADCAST_KEYS = 1_000_000


class IdentifierKey(NamedTuple):
    """A ``value`` expression that extracts one ``kind`` of identifier from a table.

    ``where`` restricts the rows it applies to, and ``as_text`` marks IDs stored as strings.
    """

    kind: str
    value: Column
    where: Column | bool = True
    as_text: bool = False

    @classmethod
    def column(cls, kind: str) -> IdentifierKey:
        return cls(kind, F.col(kind))


def fits_broadcast(size: int) -> bool:
    return size <= BROADCAST_KEYS


def digest(value: Column) -> Column:
    """Return the SHA-256 hash that is retained in place of an erased ID."""
    return F.sha2(value.cast("string"), 256)


@dataclass(frozen=True)
class ErasureTargets:
    """Up to ``size`` materialized rows with one column per ID type, e.g. ``user_id`` and ``idfv``.

    Any ID may be null. If ``digested`` is true, the columns hold each ID's :func:`digest`.
    """

    rows: DataFrame
    size: int
    digested: bool = False

    @classmethod
    def of(cls, rows: DataFrame) -> ErasureTargets:
        distinct_df = materialize(rows.distinct())
        return cls(distinct_df, distinct_df.count())

    def find(self, rows: DataFrame, keys: Sequence[IdentifierKey]) -> DataFrame:
        """Return the rows where any key matches a target.

        Small target sets use an IN filter so predicate pushdown can skip Parquet row groups.
        """
        if self.size <= PUSHED_KEYS:
            return rows.filter(self._is_listed(keys))
        return self.mark(rows, keys).filter("_hit").drop("_hit")

    def mark(self, rows: DataFrame, keys: Sequence[IdentifierKey]) -> DataFrame:
        """Add a boolean ``_hit`` column that flags rows where any key matches a target."""
        if self.size <= PUSHED_KEYS:
            return rows.withColumn("_hit", holds(self._is_listed(keys)))
        flagged_df = rows.withColumn("_hit", F.lit(False))
        for key in self._usable(keys):
            target_ids_df = self.rows.select(
                F.col(key.kind).cast("string").alias("_key")
            ).dropna()
            lookup_df = target_ids_df.distinct().withColumn("_known", F.lit(True))
            keyed_df = flagged_df.withColumn(
                "_key", F.when(F.lit(key.where), key.value.cast("string"))
            )
            if fits_broadcast(self.size):
                keyed_df = keyed_df.join(F.broadcast(lookup_df), "_key", "left")
            else:
                keyed_df = salted_join(keyed_df, lookup_df, ["_key"], "left")
            is_match = holds(F.col("_hit") | F.col("_known"))
            flagged_df = keyed_df.select(*rows.columns, is_match.alias("_hit"))
        return flagged_df

    def _usable(self, keys: Sequence[IdentifierKey]) -> list[IdentifierKey]:
        """Return the keys whose ID type exists in the targets, hashed if the targets are hashed."""
        usable_keys = [key for key in keys if key.kind in self.rows.columns]
        return (
            [key._replace(value=digest(key.value)) for key in usable_keys]
            if self.digested
            else usable_keys
        )

    @cached_property
    def _listed(self) -> dict[str, list]:
        rows = self.rows.collect()
        return {
            kind: sorted({row[kind] for row in rows} - {None})
            for kind in self.rows.columns
        }

    def _is_listed(self, keys: Sequence[IdentifierKey]) -> Column:
        def matches_target(key: IdentifierKey) -> Column:
            target_ids = self._listed[key.kind]
            return (
                key.value.isin(
                    list(map(str, target_ids)) if key.as_text else target_ids
                )
                & key.where
            )

        return any_of(
            matches_target(key) for key in self._usable(keys) if self._listed[key.kind]
        )
