"""Check a delivery's reject rate against a threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import alias_columns
from cohortkit.functions.numbers import ratio


def audit_rejects(
    df: DataFrame, group_cols: list[str], reject_limit: float
) -> DataFrame:
    """Count accepted and rejected rows per group; pass if ``pct_diff`` is below ``reject_limit``.

    ``pct_diff`` is the difference between the total and accepted row counts as a percentage of
    their mean: 0 when no rows are rejected and 200 when all are.
    """
    accepted = F.col("accepted")
    rejected = F.col("rejected")
    return (
        df.groupBy(*group_cols)
        .agg(
            *alias_columns(
                accepted=F.count_if(accepted), rejected=F.count_if(~accepted)
            )
        )
        .withColumn("pct_diff", ratio(200 * rejected, 2 * accepted + rejected))
        .withColumn("passed", F.col("pct_diff") < reject_limit)
    )
