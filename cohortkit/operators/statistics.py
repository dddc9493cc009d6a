"""Descriptive statistics over groups of any size."""

import math
from itertools import accumulate, count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import alias_columns
from cohortkit.functions.numbers import ratio
from cohortkit.functions.rules import first_match
from cohortkit.operators.joins import null_safe_join
from cohortkit.operators.order_statistics import (
    order_statistics,
    quantiles,
    with_running_totals,
)
from cohortkit.session import get_shuffle_parallelism
from cohortkit.sources.scratch import materialize

_BIN_WIDTH_FLOOR = 0.001


def summary_statistics(df: DataFrame, by: list[str], value_col: str) -> DataFrame:
    """Compute n, total, mean, min, p25, median, p75, max and stddev per group, ignoring nulls.

    Quartiles are the medians of the lower and upper halves, excluding the middle value. They
    are 0 for fewer than four values, and the standard deviation is 0 for fewer than three.
    """
    n = F.col("n")
    p25_position = (F.floor(n / 2) - 1) / 2
    quartiles = order_statistics(
        df,
        by,
        value_col,
        p25=p25_position,
        median=(n - 1) / 2,
        p75=n - 1 - p25_position,
    )
    base_stats = df.groupBy(*by).agg(
        *alias_columns(
            n=F.count(value_col),
            total=F.sum(value_col),
            min=F.min(value_col),
            max=F.max(value_col),
            stddev=F.stddev_samp(value_col),
        )
    )
    return null_safe_join(base_stats, quartiles, by, "inner").select(
        *by,
        "n",
        "total",
        ratio("total", "n").alias("mean"),
        "min",
        F.when(n >= 4, F.col("p25")).otherwise(0.0).alias("p25"),
        "median",
        F.when(n >= 4, F.col("p75")).otherwise(0.0).alias("p75"),
        "max",
        F.when(n >= 3, F.col("stddev")).otherwise(0.0).alias("stddev"),
    )


def cumulative_share(
    df: DataFrame, by: list[str], value_col: str, tie_breaker: str
) -> DataFrame:
    """Add ``value_rank`` by descending value, and the cumulative share of the group total."""
    order_by = [F.desc(value_col), tie_breaker]
    ranked = with_running_totals(
        df, by, order_by, value_rank=F.lit(1), _sum=F.col(value_col)
    )
    share = ratio("_sum", "_sum_total").alias("cumulative_share")
    return ranked.select(*df.columns, "value_rank", share)


def histograms(df: DataFrame, value_col: str) -> DataFrame:
    """Compute histograms using the Freedman-Diaconis and Scott rules, omitting empty bins."""
    values = materialize(df.select(value_col).dropna())
    n, low, high, stddev = values.agg(
        F.count("*"), F.min(value_col), F.max(value_col), F.stddev_samp(value_col)
    ).first()
    bins_by_rule = {"freedman": 1, "scott": 1}
    if low != high:
        p25, p75 = quantiles(values, [], value_col, p25=0.25, p75=0.75).first()
        for rule, spread in {
            "freedman": 2 * (p75 - p25),
            "scott": 3.5 * stddev,
        }.items():
            bins_by_rule[rule] = math.ceil(
                (high - low) / (spread / math.cbrt(n) + _BIN_WIDTH_FLOOR)
            )

    rules = [
        F.struct(
            *alias_columns(bin_rule=F.lit(rule), bins=F.lit(num_bins).cast("bigint"))
        )
        for rule, num_bins in bins_by_rule.items()
    ]
    start = F.lit(low).cast("double")
    value_range = F.lit(high).cast("double") - start
    bin_index = F.floor(ratio(F.col(value_col) - start, value_range) * F.col("bins"))
    lower_edge = start + F.col("bin_no") * value_range / F.col("bins")
    return (
        values.select(value_col, F.inline(F.array(*rules)))
        .groupBy(
            "bin_rule", F.least(bin_index, F.col("bins") - 1).alias("bin_no"), "bins"
        )
        .count()
        .select("bin_rule", "bin_no", "bins", lower_edge.alias("lower_edge"), "count")
    )


def _poisson_draw(random_bits: Column) -> Column:
    """Sample Poisson(1) from 64 random bits by inverse CDF, truncated only at double precision."""
    pmf = takewhile(
        lambda p: p > 2**-53, (math.exp(-1) / math.factorial(k) for k in count())
    )
    cdf = list(accumulate(pmf))
    uniform = F.shiftrightunsigned(random_bits, 11) * 2.0**-53
    return first_match(
        ((uniform < threshold, k) for k, threshold in enumerate(cdf)), len(cdf)
    )


def bootstrap_mean(
    df: DataFrame,
    by: list[str],
    unit_col: str,
    value_col: str,
    resamples: int = 2000,
    tail_prob: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Compute ``n``, ``mean`` and a bootstrap confidence interval for the mean of each group.

    The interval excludes ``tail_prob`` of the bootstrap distribution on each side.

    Uses the Poisson bootstrap (Chamandy et al., "Estimating Uncertainty for Massive Data
    Streams", 2012): each resample gives every unit a Poisson(1) weight. Weights are aggregated
    map-side, so only one row per task, group and resample is shuffled. They are derived from
    seeded hashes, so they do not depend on partitioning or retries.
    """
    units = df.select(*by, unit_col, value_col).dropna(subset=[value_col])
    units = materialize(
        units.repartition(get_shuffle_parallelism(df.sparkSession), unit_col)
    )
    weight = F.col("_draws")
    bounds = (
        units.withColumn("_unit", F.xxhash64(F.lit(seed), unit_col))
        .withColumn("_resample", F.explode(F.sequence(F.lit(1), F.lit(resamples))))
        .withColumn("_bits", F.xxhash64("_unit", "_resample"))
        .withColumn("_draws", _poisson_draw(F.col("_bits")))
        .groupBy(*by, "_resample")
        .agg(ratio(F.sum(weight * F.col(value_col)), F.sum(weight)).alias("_mean"))
        .groupBy(*by)
        .agg(F.percentile("_mean", [tail_prob, 1 - tail_prob]).alias("_bounds"))
    )
    sample_stats = units.groupBy(*by).agg(
        *alias_columns(
            n=F.count("*"),
            _sum=F.sum(value_col),
            _min=F.min(value_col),
            _max=F.max(value_col),
        )
    )

    def clamp_bound(index: int) -> Column:
        # Round to nine decimal places to hide floating-point noise from summation order.
        return F.least(F.greatest(F.round(F.col("_bounds")[index], 9), "_min"), "_max")

    return null_safe_join(sample_stats, bounds, by, "inner").select(
        *by,
        "n",
        *alias_columns(
            mean=ratio("_sum", "n"),
            lower_bound=clamp_bound(0),
            upper_bound=clamp_bound(1),
        ),
    )
