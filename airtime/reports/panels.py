"""Audience research: stratified panel sampling and raking to population totals."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from airtime.entities.profiles import deduplicate_profiles
from airtime.entities.views import filter_not_null
from airtime.operators.ordered import with_running_totals
from airtime.operators.skew import lookup_join
from airtime.sources.dataset import read_raw_table, read_view_log
from airtime.workspace import Scratch, materialize

RAKED_TRAITS = ("gender", "age_group", "region")

_SLICE_BITS = 12
# Once no weight's relative change exceeds this, further iterations only produce rounding noise.
_CONVERGENCE_TOLERANCE = 1e-13


def sample_viewer_panel(
    demographics: DataFrame, sampling_interval: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a sample stratified by age group and region, with sampling weights.

    Each stratum contributes exactly one in ``sampling_interval`` users, rounded up. Users are
    ranked by a seeded hash of their ID, so the sample is independent of input order. The hash's
    leading bits distribute a large stratum evenly across tasks.
    """
    users = materialize(
        deduplicate_profiles(demographics).select(
            "user_id",
            "age_group",
            "region",
            to_json(struct("age_group", "region")).alias("stratum"),
            xxhash64(lit(seed), "user_id").alias("draw"),
        )
    )
    slice_key = shiftright("draw", 64 - _SLICE_BITS)
    ranked = with_running_totals(
        users, ["stratum"], ["draw", "user_id"], slice_key, rank=lit(1)
    )
    quotas = (
        users.groupBy("stratum")
        .count()
        .withColumn("quota", ceil(col("count") / sampling_interval))
    )
    return (
        lookup_join(ranked, quotas, "stratum")
        .filter(col("rank") <= col("quota"))
        .select(
            "user_id",
            "age_group",
            "region",
            (col("count") / col("quota")).alias("weight"),
        )
    )


def rake_audience_weights(
    views: DataFrame,
    demographics: DataFrame,
    device: str = "Smart TV",
    max_iterations: int = 20,
) -> DataFrame:
    """Weight viewers on ``device`` to match the gender, age and region marginals of all users.

    Viewers with the same traits always have the same weight, so raking (iterative proportional
    fitting) runs on one row per combination of traits instead of one row per user.
    """
    device_viewers = (
        views.filter(col("device") == device).select("user_id", "device").distinct()
    )
    cells = materialize(
        filter_not_null(deduplicate_profiles(demographics), *RAKED_TRAITS)
        .join(device_viewers, "user_id", "left")
        .groupBy(*RAKED_TRAITS)
        .agg(count("*").alias("users"), count("device").alias("viewers"))
    )
    raked = cells.withColumn("weight", when(col("viewers") > 0, 1.0))
    with Scratch(views.sparkSession, "raking") as scratch:
        for _ in range(max_iterations):
            raked = raked.withColumn("before", col("weight"))
            raked = scratch.store(reduce(_match_margin, RAKED_TRAITS, raked))
            if raked.filter(
                F.abs(col("weight") / col("before") - 1) > _CONVERGENCE_TOLERANCE
            ).isEmpty():
                break
        return materialize(
            filter_not_null(raked, "weight").select(*RAKED_TRAITS, "viewers", "weight")
        )


def _match_margin(cells: DataFrame, trait: str) -> DataFrame:
    """Scale weights so the weighted viewer count equals the user count for each ``trait`` value."""
    factor = F.sum("users") / F.sum(col("viewers") * col("weight"))
    cells_with_factor = cells.join(
        cells.groupBy(trait).agg(factor.alias("factor")), trait
    )
    return cells_with_factor.withColumn("weight", col("weight") * col("factor")).drop(
        "factor"
    )


def run_sample_viewer_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 10% stratified sample of users."""
    return sample_viewer_panel(read_raw_table(spark, data_dir, "demographics"))


def run_rake_audience_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that make Smart TV viewers representative of all users."""
    demographics = read_raw_table(spark, data_dir, "demographics")
    return rake_audience_weights(read_view_log(spark, data_dir), demographics)
