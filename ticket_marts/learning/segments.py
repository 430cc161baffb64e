"""Cluster agents by performance metrics to support coaching."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, log1p, stddev_pop

from ticket_marts.functions.measures import breach_rate
from ticket_marts.storage.scratch import materialize

PROFILE_FEATURES = ("log_response", "log_resolution", "breach_rate")
# A standard deviation this small is rounding error, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def agent_profiles(tickets: DataFrame) -> DataFrame:
    """Return mean log durations and breach rate per agent, dropping agents missing a duration."""
    profiles = tickets.groupBy("agent_id").agg(
        avg(log1p("first_response_minutes")).alias("log_response"),
        avg(log1p("resolution_minutes")).alias("log_resolution"),
        breach_rate(),
    )
    return profiles.dropna()


def segment_agents(tickets: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign each agent profile a `segment` by k-means on standardized features; 0 is fastest."""
    profiles = materialize(agent_profiles(tickets), "agent-profiles")
    stddevs = profiles.agg(
        *(stddev_pop(feature).alias(feature) for feature in PROFILE_FEATURES)
    ).first()
    nonconstant_features = [
        feature for feature in PROFILE_FEATURES if (stddevs[feature] or 0) > _MIN_STDDEV
    ]
    if not nonconstant_features:
        return profiles.withColumn("segment", lit(0))

    scaled_features = array(
        *(col(feature) / stddevs[feature] for feature in nonconstant_features)
    )
    features_df = profiles.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(k=num_segments, seed=0, maxIter=100, tol=0.01).fit(features_df)
    centroid_scores = [
        (centroid.sum(), cluster_id)
        for cluster_id, centroid in enumerate(model.clusterCenters())
    ]
    cluster_ranks = [sorted(centroid_scores).index(entry) for entry in centroid_scores]
    segment = lit(cluster_ranks)[col("prediction")].alias("segment")
    return model.transform(features_df).select(*profiles.columns, segment)
