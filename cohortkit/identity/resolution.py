"""Resolve the device IDs reported by ad partners to a phone (``synthetic_id``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import alias_columns
from cohortkit.functions.ids import DEVICE_IDS, NOT_AVAILABLE, ZERO_UUID
from cohortkit.identity.id_map import COMBINATIONS_TABLE, unmapped_events
from cohortkit.operators.joins import null_safe_join, salted_join, union_by_name
from cohortkit.operators.ranking import first_per_key
from cohortkit.sources.workspace import Workspace

_EVENT_IDS = ["idfa", "idfv", "android_id"]

# Join keys for each pass and platform: (record ID column, event ID column).
# The advertising ID goes first because it is shared by all apps on a phone.
MATCH_PASSES = (
    {"ios": ("idfa", "idfa"), "android": ("adid", "idfa")},
    {
        "ios": ("idfv", "idfv"),
        "android": ("android_id", "android_id"),
        "amazon": ("android_id", "android_id"),
    },
)


def build_phone_lookup(ws: Workspace) -> DataFrame:
    """Build a lookup from ``id_type`` and ``id`` to each ``synthetic_id`` seen with that ID.

    If the identity job has run, its stored ID combinations replace the events it has already
    loaded. They do not distinguish 'N/A' from null, so that placeholder then never matches.
    """
    combinations = ws.table(COMBINATIONS_TABLE)
    sources = [unmapped_events(ws)]
    if combinations.exists():
        sources.append(combinations.read().replace(NOT_AVAILABLE, None))
    return (
        union_by_name(sources)
        .filter(F.col("synthetic_id").isNotNull())
        .select("synthetic_id", *_EVENT_IDS)
        .distinct()
        .unpivot("synthetic_id", _EVENT_IDS, "id_type", "id")
        .filter(F.col("id") != ZERO_UUID)
    )


def _min_synthetic_id_by_key(directory: DataFrame, *keys: str) -> DataFrame:
    return directory.groupBy(*keys).agg(F.min("synthetic_id").alias("synthetic_id"))


def resolve_by_first_id(records: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``synthetic_id`` by joining on each record's highest-priority ID, ignoring ID type."""
    with_join_key = records.withColumn("id", F.coalesce(*DEVICE_IDS))
    resolved = salted_join(
        with_join_key, _min_synthetic_id_by_key(directory, "id"), ["id"], "left"
    )
    return resolved.select(*records.columns, "synthetic_id")


def resolve_in_passes(
    records: DataFrame, directory: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Add ``synthetic_id`` and the ``match_pass`` that found it; both are null if unmatched.

    All passes run in a single join, and each record keeps its first matching pass. Records
    must be unique on ``key_cols``.
    """
    candidate_structs = [
        F.when(
            F.col("platform") == platform,
            F.struct(
                *alias_columns(
                    match_pass=F.lit(pass_num), id_type=F.lit(id_type), id=F.col(id_col)
                )
            ),
        )
        for pass_num, platform_keys in enumerate(MATCH_PASSES, 1)
        for platform, (id_col, id_type) in platform_keys.items()
    ]
    candidates = records.select(
        *key_cols, F.inline(F.array(*candidate_structs))
    ).dropna(subset=["id"])
    matches = salted_join(
        candidates,
        _min_synthetic_id_by_key(directory, "id_type", "id"),
        ["id_type", "id"],
    )
    first_matches = first_per_key(matches, key_cols, ["match_pass"])
    resolved = first_matches.select(*key_cols, "synthetic_id", "match_pass")
    return null_safe_join(records, resolved, key_cols, "left")
