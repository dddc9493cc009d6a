"""Group accounts that are transitively linked through shared devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.columns import alias_columns
from cohortkit.functions.ids import is_valid_id
from cohortkit.operators.components import connected_components
from cohortkit.operators.joins import with_group_totals
from cohortkit.sources.inputs import Inputs
from cohortkit.sources.scratch import materialize


def account_groups(events: DataFrame) -> DataFrame:
    """Return each user seen on a valid device, with their group's ID (minimum user ID) and size.

    A device's owner is its lowest user ID, and each of its other users gets an edge to the owner.
    A device with n users thus adds n - 1 edges, and the many unshared devices add none.
    """
    valid_events = events.filter(is_valid_id("idfv") & F.col("user_id").isNotNull())
    device_users = materialize(valid_events.select("idfv", "user_id").distinct())
    with_owner = materialize(
        with_group_totals(device_users, ["idfv"], owner=F.min("user_id"))
    )
    components = connected_components(with_owner, "user_id", "owner").withColumnRenamed(
        "node", "user_id"
    )
    members = (
        with_owner.groupBy("user_id")
        .agg(F.count_if(F.col("user_id") == F.col("owner")).alias("devices"))
        .join(components, "user_id", "left")
        .select(
            "user_id", "devices", *alias_columns(group_id=F.coalesce("root", "user_id"))
        )
    )
    return with_group_totals(
        members, ["group_id"], group_users=F.count("*"), group_devices=F.sum("devices")
    ).drop("devices")


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of accounts linked through shared devices."""
    return account_groups(Inputs(spark, data_dir).events)
