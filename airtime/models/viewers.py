"""Viewer segmentation and age group prediction from viewing behaviour."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    col,
    count_if,
    floor,
    get,
    hour,
    isnull,
    lit,
    sqrt,
    when,
)

from airtime.entities.profiles import deduplicate_profiles
from airtime.entities.views import filter_not_null, view_count
from airtime.models.fitting import shrunk_mean, assemble_vector
from airtime.schemas import AGE_GROUPS, DEVICES, GENRES
from airtime.sources.dataset import read_raw_table, read_view_log
from airtime.workspace import materialize

# Pseudo-count that shrinks the shares of users with few views towards a uniform distribution.
_PRIOR_VIEWS = 4


def cluster_viewers(
    views: DataFrame, num_segments: int = 6, min_views: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster users by their share of views in each genre, using k-means.

    ``distance`` is the Euclidean distance from a user's shares to their segment's centroid.
    """
    genre_shares = [
        avg((col("genre") == genre).cast("int")).alias(genre) for genre in GENRES
    ]
    users = materialize(
        filter_not_null(views, "user_id")
        .filter(col("genre").isin(*GENRES))
        .groupBy("user_id")
        .agg(view_count(), *genre_shares)
        .filter(col("views") >= min_views)
    ).withColumn("features", assemble_vector([col(genre) for genre in GENRES]))
    if users.isEmpty():
        clustered = users.withColumn("segment", lit(0))
    else:
        k_means = KMeans(
            k=num_segments, seed=seed, maxIter=40, tol=1e-3, predictionCol="segment"
        )
        clustered = k_means.fit(users).transform(users)
    centroids = clustered.groupBy("segment").agg(
        *(avg(genre).alias(f"mean_{genre}") for genre in GENRES)
    )
    distance = sqrt(sum((col(genre) - col(f"mean_{genre}")) ** 2 for genre in GENRES))
    # Safe to broadcast: there is only one centroid row per segment.
    return clustered.join(broadcast(centroids), "segment").select(
        "user_id", "views", "segment", distance.alias("distance")
    )


def infer_age_group(
    views: DataFrame, demographics: DataFrame, is_holdout: Column
) -> DataFrame:
    """Predict each viewer's age group from their viewing by genre, device and time of day.

    Users with a known age group get the ``role`` train, or test where ``is_holdout`` is true; the
    rest are unlabelled. The model is fitted on train users only.
    """
    view_counts, features = _build_viewing_features(views)
    labels = (
        deduplicate_profiles(demographics)
        .filter(col("age_group").isin(*AGE_GROUPS))
        .select("user_id", col("age_group").alias("known_age_group"))
    )
    is_unlabelled = isnull("known_age_group")
    role = when(is_unlabelled, "unlabelled").when(is_holdout, "test").otherwise("train")
    users = materialize(
        view_counts.select("user_id", assemble_vector(features).alias("features"))
        .join(labels, "user_id", "left")
        .withColumn("role", role)
    )
    age_groups = lit(list(AGE_GROUPS))
    training = users.filter(col("role") == "train").withColumn(
        "label", array_position(age_groups, col("known_age_group")) - 1
    )
    if training.isEmpty():
        scored = users.withColumn("prediction", lit(len(AGE_GROUPS) // 2))
    else:
        classifier = LogisticRegression(
            family="multinomial", regParam=0.02, maxIter=30, tol=1e-4
        )
        scored = classifier.fit(training).transform(users)
    predicted = get(age_groups, col("prediction").cast("int")).alias(
        "predicted_age_group"
    )
    return scored.select("user_id", "role", "known_age_group", predicted)


def _build_viewing_features(views: DataFrame) -> tuple[DataFrame, Sequence[Column]]:
    """Return per-user view counts by category, and expressions for their smoothed shares."""
    dimensions = [
        (col("genre"), GENRES),
        (col("device"), DEVICES),
        (floor(hour("timestamp") / 3), range(8)),
        (col("is_live"), (False, True)),
    ]
    categories = [
        (dim == value, 1 / len(values))
        for dim, values in dimensions
        for value in values
    ]
    counts = [
        count_if(matches).alias(f"kind_{index}")
        for index, (matches, _) in enumerate(categories)
    ]
    shares = [
        shrunk_mean(col(f"kind_{index}"), col("views"), uniform_prior, _PRIOR_VIEWS)
        for index, (_, uniform_prior) in enumerate(categories)
    ]
    return (
        filter_not_null(views, "user_id").groupBy("user_id").agg(view_count(), *counts),
        shares,
    )


def run_cluster_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster viewers into six segments by genre mix."""
    return cluster_viewers(read_view_log(spark, data_dir))


def run_infer_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every viewer's age group, holding out user ids ending in 0 or 5 as the test set."""
    is_holdout = col("user_id").endswith("0") | col("user_id").endswith("5")
    return infer_age_group(
        read_view_log(spark, data_dir),
        read_raw_table(spark, data_dir, "demographics"),
        is_holdout,
    )
