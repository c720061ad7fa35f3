"""Segment users by their activity rate on each day of the week."""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions.calendar import DAYS_PER_WEEK, periods_between
from snapmart.functions.datelists import dates_between
from snapmart.sources.scratch import materialise

Centroids = list[list[float]]


def build_weekday_profiles(datelists: DataFrame, first: date, last: date) -> DataFrame:
    """Compute the activity rate per day of the week for each user active in the date range."""
    weekday_counts = Counter(day.weekday() for day in periods_between(first, last))

    def activity_rate(weekday: int) -> Column:
        active_days = F.size(F.filter("dates", lambda day: F.weekday(day) == weekday))
        return active_days / max(weekday_counts[weekday], 1)

    return (
        datelists.withColumn("dates", dates_between("dates", first, last))
        .filter(F.size("dates") > 0)
        .select(
            "user_id",
            F.array(*map(activity_rate, range(DAYS_PER_WEEK))).alias("profile"),
        )
    )


def segment_users(
    datelists: DataFrame, first: date, last: date, num_segments: int = 5
) -> DataFrame:
    """Cluster weekday profiles with k-means. No segment is empty, given enough distinct profiles.

    The model is fitted on distinct profiles weighted by user count, so training cost does not
    grow with the number of users.
    """
    user_profiles = materialise(build_weekday_profiles(datelists, first, last))
    profile_counts = materialise(user_profiles.groupBy("profile").count())
    if profile_counts.count() <= num_segments:
        centroids = sorted(row.profile for row in profile_counts.collect())
    else:
        vectors = profile_counts.withColumn("features", array_to_vector("profile"))
        model = KMeans(k=num_segments, weightCol="count", seed=0, tol=1e-2).fit(vectors)
        fitted_centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        centroids = reseed_empty_clusters(
            profile_counts, fitted_centroids, num_segments
        )
    return user_profiles.withColumn(
        "segment", _find_nearest_centroid(centroids).segment
    )


def reseed_empty_clusters(
    profiles: DataFrame, centroids: Centroids, num_segments: int
) -> Centroids:
    """Reseed each missing or empty cluster with the profile farthest from its nearest centroid.

    Requires at least ``num_segments`` distinct profiles.
    """
    while True:
        assignments = profiles.select(
            "profile", F.inline(F.array(_find_nearest_centroid(centroids)))
        )
        non_empty_segments = sorted(
            row.segment for row in assignments.select("segment").distinct().collect()
        )
        if len(non_empty_segments) == num_segments:
            return centroids
        farthest = assignments.orderBy(F.desc("distance"), "profile").first()
        centroids = [
            *(centroids[segment] for segment in non_empty_segments),
            farthest.profile,
        ]


def _find_nearest_centroid(centroids: Centroids) -> Column:
    """Return the squared ``distance`` and ``segment`` index of the profile's nearest centroid."""

    def score_centroid(centroid: Column, segment: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(distance.alias("distance"), segment.alias("segment"))

    return F.array_min(
        F.transform(F.lit(centroids).cast("array<array<double>>"), score_centroid)
    )
