"""Erasure rules for each stored table. All rules are idempotent.

Tables without an explicit rule fall back to schema-based rules: rows of erased devices and phones
are deleted, and PII columns of erased users are set to null. This covers new tables by default.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.audiences.members import NO_REPLY_DOMAIN
from cohortkit.functions.columns import any_of, holds
from cohortkit.functions.ids import DEVICE_IDS, ZERO_UUID, install_idfv
from cohortkit.privacy.targets import IdentifierKey, ErasureTargets

# The phones stage runs before the ads stage, which masks the IDs that link a record to a phone.
# The identity map is erased last so other systems can look up a user's devices until then.
STAGE_FIELDS = (
    "events_stage",
    "devices_stage",
    "account_stage",
    "phones_stage",
    "ads_stage",
    "id_map_stage",
)
PERSONAL_COLUMNS = (
    "username",
    "user_name",
    "display_name",
    "email",
    "email_address",
    "city",
    "birthdate",
    "zip",
)

_AUDIENCE_FEEDS = (
    "summary",
    "affinity",
    "tags_and_flags",
    "churn_flags",
    "unsubscribe",
    "loyalty",
)
_MAIL_KINDS = ("bounce", "click", "fail", "launch_state", "open", "program", "sent")
_RESOLVED_INSTALL_TABLES = (
    "ranked_installs",
    "attributed_installs",
    "unattributed_installs",
)
_AD_ENGAGEMENT_TABLES = ("ad_clicks", "ad_impressions")


@dataclass(frozen=True)
class ErasureRule:
    """Rows whose ``keys`` match a target are deleted if ``deletes`` is true, and masked otherwise.

    Masks for columns missing from the table are ignored.
    """

    keys: Sequence[IdentifierKey]
    masks: Mapping[str, Column] = field(default_factory=dict)
    deletes: Column | bool = False

    def affected(self, df: DataFrame, targets: ErasureTargets) -> DataFrame:
        """Return the rows the rule would mask or delete; empty once the rule has been applied."""
        unmasked = (
            ~F.col(name).eqNullSafe(mask) for name, mask in self._masks_for(df).items()
        )
        return targets.find(df, self.keys).filter(any_of(unmasked) | self.deletes)

    def apply(self, df: DataFrame, targets: ErasureTargets) -> DataFrame:
        is_match = F.col("_hit")
        masks = self._masks_for(df)
        masked_cols = {
            name: F.when(is_match, mask).otherwise(F.col(name))
            for name, mask in masks.items()
        }
        retained_df = targets.mark(df, self.keys).filter(~(is_match & self.deletes))
        return retained_df.withColumns(masked_cols).drop("_hit")

    def _masks_for(self, df: DataFrame) -> dict[str, Column]:
        return {name: self.masks[name] for name in df.columns if name in self.masks}


def get_erasure_rule(
    stage: str, table: str, columns: Sequence[str]
) -> ErasureRule | None:
    """Return the stage's rule for a table based on its name and columns, or None if none applies."""
    base_name = normalize_table_name(table)
    if any(base_name in rules_of(stage_field) for stage_field in STAGE_FIELDS):
        return rules_of(stage).get(base_name)
    if stage == "devices_stage" and "idfv" in columns:
        return _delete_rule(IdentifierKey.column("idfv"))
    if stage == "phones_stage" and "synthetic_id" in columns:
        return _delete_rule(IdentifierKey.column("synthetic_id"))
    if (
        stage == "account_stage"
        and "user_id" in columns
        and set(PERSONAL_COLUMNS) & set(columns)
    ):
        return ErasureRule(
            [IdentifierKey.column("user_id")], _null_masks(*PERSONAL_COLUMNS)
        )
    return None


def normalize_table_name(name: str) -> str:
    """Strip the run directory and numeric parameter suffixes from a table name for rule lookup."""
    return re.sub(r"(_\d+)+$", "", name.rpartition("/")[2])


@cache
def rules_of(stage: str) -> dict[str, ErasureRule]:
    """Return the explicit rules of an erasure stage, keyed by table name."""
    rule_builders = (
        _event_rules,
        _device_rules,
        _account_rules,
        _phone_rules,
        _ad_rules,
        _id_map_rules,
    )
    return rule_builders[STAGE_FIELDS.index(stage)]()


def _delete_rule(*keys: IdentifierKey) -> ErasureRule:
    return ErasureRule(keys, deletes=True)


def _null_masks(*columns: str) -> dict[str, Column]:
    return dict.fromkeys(columns, F.lit(None))


def _assign_rule(rule: ErasureRule, *tables: str) -> dict[str, ErasureRule]:
    return dict.fromkeys(tables, rule)


def _ad_identifier_masks() -> dict[str, Column]:
    """Return null masks for device and phone IDs. Ad partner rows are kept for campaign counts."""
    return _null_masks(*DEVICE_IDS, "synthetic_id", "ad_partner_id", "origination_ip")


def _event_rules() -> dict[str, ErasureRule]:
    def nullify_for_event(event_name: str, attribute: str) -> Column:
        return F.when(F.col("event_name") != event_name, F.col(attribute))

    # These two attributes contain text entered by the user.
    user_input_masks = {
        "str_attr1": nullify_for_event("registerBegin", "str_attr1"),
        "str_attr2": nullify_for_event("clientError", "str_attr2"),
    }
    id_masks = dict.fromkeys(("idfv", "idfa"), F.lit(ZERO_UUID))
    return {
        "events_client": ErasureRule(
            [IdentifierKey.column("user_id")],
            id_masks | user_input_masks | _null_masks("user_name"),
        )
    }


def _device_rules() -> dict[str, ErasureRule]:
    user_key = IdentifierKey.column("user_id")
    device_key = IdentifierKey.column("idfv")
    mask_device_rule = ErasureRule([user_key], {"idfv": F.lit(ZERO_UUID)})
    return (
        _assign_rule(_delete_rule(user_key), "cash_events")
        | _assign_rule(
            _delete_rule(device_key),
            "device_sessions",
            "merged_sessions",
            "live_sessions",
        )
        | _assign_rule(
            _delete_rule(device_key), "device_day", "device_lifetime", "device_numbers"
        )
        | _assign_rule(
            mask_device_rule, "entry_device_asof", "entry_net_revenue", "last_sightings"
        )
    )


def _account_rules() -> dict[str, ErasureRule]:
    user_key = IdentifierKey.column("user_id")
    alert_key = IdentifierKey(
        "user_id", F.col("subject_id"), where=~F.col("rule").endswith("_prize")
    )
    raw_line_key = IdentifierKey(
        "user_id", F.regexp_extract("line", r"\A\W*(\d+)", 1).try_cast("bigint")
    )
    recipient_keys = [
        IdentifierKey("user_id", F.col("customer_id"), as_text=True),
        IdentifierKey("email", F.lower("email")),
    ]
    # Keep contacts with a placeholder address: they notify the mail service of the deletion.
    is_tombstone = holds(F.col("email_address").endswith(NO_REPLY_DOMAIN))
    return (
        _assign_rule(
            _delete_rule(user_key),
            "client_combos",
            *(f"audience_{feed}" for feed in _AUDIENCE_FEEDS),
        )
        | _assign_rule(
            ErasureRule([user_key], _null_masks("city", "birthdate"), ~is_tombstone),
            "audience_contacts",
        )
        | _assign_rule(
            ErasureRule([user_key], _null_masks("display_name", "line")),
            "user_aux",
            "user_aux_history",
        )
        | _assign_rule(
            ErasureRule([raw_line_key], _null_masks("line")), "user_aux_rejects"
        )
        | _assign_rule(
            ErasureRule([alert_key], _null_masks("subject_name", "email")),
            "fraud_alerts",
        )
        | _assign_rule(
            ErasureRule(
                recipient_keys, _null_masks("email", "reason", "subject", "offer_url")
            ),
            *(f"mail_{kind}" for kind in _MAIL_KINDS),
        )
    )


def _phone_rules() -> dict[str, ErasureRule]:
    phone_key = IdentifierKey.column("synthetic_id")
    user_events_rule = ErasureRule(
        [IdentifierKey.column("user_id")],
        _null_masks("synthetic_id", "android_id", "install_id"),
    )
    return (
        _assign_rule(
            _delete_rule(phone_key), "casual_purchase_cohorts", "device_first_source"
        )
        | _assign_rule(
            ErasureRule([phone_key], _ad_identifier_masks()),
            *_RESOLVED_INSTALL_TABLES,
            *_AD_ENGAGEMENT_TABLES,
        )
        | _assign_rule(user_events_rule, "events_client")
    )


def _ad_rules() -> dict[str, ErasureRule]:
    def build_device_keys(
        get_id_column: Callable[[str], Column],
    ) -> list[IdentifierKey]:
        idfa, idfv, android_id, adid = map(get_id_column, DEVICE_IDS)
        idfv_keys = [
            IdentifierKey("idfv", F.upper(idfv)),
            IdentifierKey("idfv", F.md5(android_id)),
        ]
        return [
            *idfv_keys,
            IdentifierKey("idfa", F.upper(idfa)),
            IdentifierKey("idfa", F.upper(adid)),
        ]

    def extract_from_raw_line(name: str) -> Column:
        return F.regexp_extract("line", rf'{name}[\\"\s]*[:=][\\"\s]*([\w-]+)', 1)

    device_key = IdentifierKey.column("idfv")
    ad_records_rule = ErasureRule(
        [IdentifierKey("idfv", install_idfv()), *build_device_keys(F.col)],
        _ad_identifier_masks(),
    )
    staging_keys = build_device_keys(
        lambda name: F.col("idfa" if name == "adid" else name)
    )
    rejects_rule = ErasureRule(
        build_device_keys(extract_from_raw_line), _null_masks("line")
    )
    return (
        _assign_rule(
            ad_records_rule,
            "ad_partner_installs",
            *_RESOLVED_INSTALL_TABLES,
            *_AD_ENGAGEMENT_TABLES,
        )
        | _assign_rule(
            ErasureRule(staging_keys, _ad_identifier_masks()), "staged_installs"
        )
        | _assign_rule(
            rejects_rule, "install_rejects", "click_rejects", "impression_rejects"
        )
        | _assign_rule(
            _delete_rule(device_key),
            "device_summary",
            "all_app_summary",
            "device_channel_cohorts",
        )
        | _assign_rule(
            _delete_rule(device_key),
            "device_hardware",
            "device_attribution",
            "device_sources",
        )
        | _assign_rule(_delete_rule(device_key), "device_first_events")
        | _assign_rule(
            _delete_rule(device_key),
            "device_last_click",
            "device_totals",
            "observation_features",
        )
        | _assign_rule(
            _delete_rule(device_key),
            "install_value_features",
            "install_profile_features",
            "ltv_scores",
        )
        | _assign_rule(
            ErasureRule([device_key], {"idfv": F.lit(ZERO_UUID)}), "model_scores"
        )
    )


def _id_map_rules() -> dict[str, ErasureRule]:
    device_key = IdentifierKey.column("idfv")
    combination_user_key = IdentifierKey("user_id", F.col("user_key"), as_text=True)
    id_map_user_key = IdentifierKey(
        "user_id", F.col("id"), where=F.col("id_type") == "user_id", as_text=True
    )
    return _assign_rule(
        _delete_rule(device_key, id_map_user_key), "device_id_map"
    ) | _assign_rule(
        _delete_rule(device_key, combination_user_key),
        "id_combinations",
        "live_id_combinations",
    )
