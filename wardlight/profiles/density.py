"""Density estimation model that treats non-constant command counts as independent Gaussians."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.numbers import array_sum
from wardlight.profiles.activity import (
    LOW_VARIANCE_THRESHOLD,
    USER_KEY,
    low_variance_outlier_commands,
    is_low_variance_outlier,
)

THRESHOLD_COLUMNS = [
    "min_log_density",
    "p05_log_density",
    "median_log_density",
    "max_log_density",
]

# Tolerances that prevent floating-point noise from flagging a vector seen in training.
_DENSITY_TOLERANCE = 1e-6
_COUNT_TOLERANCE = 1e-9


def log_density() -> Column:
    """Return the base-10 log density of a vector under its user's baseline.

    Terms are summed in log space, so the result stays finite where the product would underflow.
    """

    def command_log_density(count: Column, index: Column) -> Column:
        stddev = F.get("stddevs", index)
        z = (count - F.get("means", index)) / stddev
        log_pdf = -z * z / 2 - F.log(stddev * math.sqrt(2 * math.pi))
        return F.when(
            stddev > LOW_VARIANCE_THRESHOLD, log_pdf / math.log(10)
        ).otherwise(0.0)

    return array_sum(F.transform("features", command_log_density))


def train_density_models(vectors: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add exact order statistics of the training vectors' log densities to each user's baseline."""
    periods, rank = F.col("periods"), F.col("place")
    ranked_df = (
        vectors.join(baselines, USER_KEY)
        .select(*USER_KEY, periods, log_density().alias("density"))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*USER_KEY).orderBy("density")) - 1,
        )
    )
    quantile_ranks = [
        F.lit(0),
        F.floor((periods + 10) / 20),
        F.least(F.floor((periods + 1) / 2), periods - 1),
        periods - 1,
    ]
    quantiles = (
        F.max(F.when(rank == target_rank, F.col("density")))
        for target_rank in quantile_ranks
    )
    thresholds_df = ranked_df.groupBy(*USER_KEY).agg(
        *(quantile.alias(name) for quantile, name in zip(quantiles, THRESHOLD_COLUMNS))
    )
    return baselines.join(thresholds_df, USER_KEY)


def density_verdict(scored: DataFrame) -> DataFrame:
    """Flag anomalies in vectors already joined to their user's density model.

    A vector is an ``anomaly`` if its density is below the training minimum or it has a low-variance
    outlier (``breach``). ``blamed_cmd`` is the last command that is a low-variance outlier or more
    than two standard deviations above its mean.
    """

    def is_outlier(_: Column, index: Column) -> Column:
        upper_bound = F.get("means", index) + 2 * F.get("stddevs", index)
        return is_low_variance_outlier(index) | (
            F.get("features", index) - upper_bound > _COUNT_TOLERANCE
        )

    is_below_min_density = (
        F.col("min_log_density") - F.col("log_density") > _DENSITY_TOLERANCE
    )
    anomalous_command = F.try_element_at(F.filter("commands", is_outlier), F.lit(-1))
    return (
        scored.withColumns(
            {
                "log_density": log_density(),
                "breach": F.size(low_variance_outlier_commands()) > 0,
            }
        )
        .withColumn("anomaly", F.col("breach") | is_below_min_density)
        .withColumn("blamed_cmd", F.when(F.col("anomaly"), anomalous_command))
    )
