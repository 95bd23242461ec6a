"""Segment audiences with k-means on each user's share of impressions by category."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from bidloom.operators.requests.slots import is_identified_user
from bidloom.plans.records import deduplicate_records
from bidloom.plans.running import with_global_running_aggregates
from bidloom.plans.skew import lookup_join
from bidloom.sources.scratch import materialize


def build_category_profiles(impressions: DataFrame) -> DataFrame:
    """Return each identified user's impression count and ``profile``, a map from category to impression share."""
    return (
        deduplicate_records(
            impressions.filter(is_identified_user(col("user_id"))),
            "user_id",
            "category",
        )
        .groupBy("user_id", "category")
        .agg(count("*").alias("served"))
        .groupBy("user_id")
        .agg(
            F.sum("served").alias("impressions"),
            expr("collect_list(struct(category, served)) AS counts"),
        )
        .selectExpr(
            "user_id",
            "impressions",
            "transform_values(map_from_entries(counts), (category, served) -> served / impressions) AS profile",
        )
    )


def _with_feature_vectors(profiles: DataFrame) -> DataFrame:
    """Add ``point``, the profile encoded as a sparse vector struct with one dimension per category."""
    shares = profiles.select("user_id", explode("profile").alias("category", "share"))
    category_index = with_global_running_aggregates(
        shares.select("category").distinct(), ["category"], before=(F.sum, lit(1))
    )
    dimensions = materialize(
        category_index.selectExpr("category", "int(coalesce(before, 0)) AS dimension"),
        "dimensions",
    )
    vector_sql = f"struct(0Y AS type, {dimensions.count()} AS size, sorted.dimension AS indices, sorted.share AS values)"
    return (
        lookup_join(shares, dimensions, ["category"], "inner", spread_by="user_id")
        .groupBy("user_id")
        .agg(expr("sort_array(collect_list(struct(dimension, share))) AS sorted"))
        .selectExpr("user_id", f"{vector_sql} AS point")
        .join(profiles, "user_id")
    )


def assign_segments(
    profiles: DataFrame, num_segments: int = 6, seed: int = 42
) -> DataFrame:
    """Add each user's ``segment`` by clustering over all users and all categories."""
    user_points = materialize(
        _with_feature_vectors(materialize(profiles, "profiles")), "points"
    )
    distinct_points = materialize(
        user_points.groupBy("point").agg(count("*").alias("users")), "distinct-points"
    )
    if distinct_points.count() <= num_segments:
        sorted_points = distinct_points.agg(
            sort_array(collect_list("point")).alias("points")
        )
        assignments = sorted_points.select(
            posexplode("points").alias("segment", "point")
        )
    else:
        # Parsing JSON is the only way to create a sparse vector with built-in functions.
        vector = from_json(
            to_json(struct("point")), StructType().add("point", VectorUDT())
        )["point"]
        features = distinct_points.withColumn("features", vector)
        k_means = KMeans(
            k=num_segments,
            seed=seed,
            maxIter=30,
            tol=2e-3,
            weightCol="users",
            predictionCol="segment",
        )
        assignments = materialize(
            k_means.fit(features).transform(features).select("point", "segment"),
            "assigned",
        )
    user_segments = lookup_join(
        user_points, assignments, ["point"], "inner", spread_by="user_id"
    )
    return materialize(user_segments.select(*profiles.columns, "segment"), "segments")


def compute_centroids(user_segments: DataFrame) -> DataFrame:
    """Compute the unweighted mean of user shares per segment and category."""
    segment_sizes = user_segments.groupBy("segment").agg(count("*").alias("users"))
    return (
        user_segments.select("segment", explode("profile").alias("category", "share"))
        .groupBy("segment", "category")
        .agg(F.sum("share").alias("shares"))
        .join(segment_sizes, "segment")
        .selectExpr("segment", "category", "shares / users AS mean_share")
    )


def compute_centroid_distances(
    user_segments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Compute each user's squared distance to their centroid as |x|^2 - 2 dot(x, m) + |m|^2, with x sparse over served categories."""
    squared_norms = centroids.groupBy("segment").agg(
        expr("sum(mean_share * mean_share) AS norm")
    )
    shares = user_segments.select(
        "user_id",
        "impressions",
        "segment",
        explode("profile").alias("category", "share"),
    )
    return (
        lookup_join(
            shares,
            centroids.join(squared_norms, "segment"),
            ["segment", "category"],
            spread_by="user_id",
        )
        .groupBy("user_id", "impressions", "segment")
        .agg(
            expr(
                "greatest(sum(share * (share - 2 * mean_share)) + max(norm), 0D) AS distance"
            )
        )
    )
