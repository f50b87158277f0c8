"""Cluster stations by the shape of their wait distribution."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
)

from railwait.functions.clock import MINUTE
from railwait.functions.numbers import truncating_div
from railwait.operators.projection import filter_not_null
from railwait.sources.scratch import materialize

log = logging.getLogger(__name__)

BAND_SECONDS = 5 * MINUTE
PROFILE_BANDS = 6
MIN_ARRIVALS = 30


def wait_profiles(gold_df: DataFrame) -> DataFrame:
    """Build a normalized wait histogram for each station with at least ``MIN_ARRIVALS`` arrivals.

    The first and last bands are open-ended.
    """
    raw_band = truncating_div(col("seconds"), BAND_SECONDS)
    band = greatest(lit(0), least(raw_band, lit(PROFILE_BANDS - 1)))
    fractions = (count_if(band == i) / count("*") for i in range(PROFILE_BANDS))
    return (
        filter_not_null(gold_df, "station")
        .groupBy("station")
        .agg(count("*").alias("arrivals"), array(*fractions).alias("profile"))
        .where(col("arrivals") >= MIN_ARRIVALS)
    )


def cluster_stations(
    gold_df: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Assign a k-means ``cluster`` to each profile, avoiding empty clusters where possible."""
    profiles_df = materialize(wait_profiles(gold_df))
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster", lit(0))
    features_df = profiles_df.select(array_to_vector("profile").alias("features"))
    model = KMeans(k=num_clusters, seed=seed).fit(features_df)
    centres = [centre.tolist() for centre in model.clusterCenters()]
    while True:
        distances_df = profiles_df.withColumn(
            "distances", array(*map(_squared_distance, centres))
        )
        min_distance = array_min("distances")
        cluster = (array_position("distances", min_distance) - 1).cast("int")
        clustered_df = distances_df.select(
            *profiles_df.columns, cluster.alias("cluster")
        )
        summaries = cluster_profiles(clustered_df).collect()
        farthest_row = None
        if len(summaries) < num_clusters:
            farthest_row = (
                distances_df.where(min_distance > 0)
                .orderBy(min_distance.desc(), "station")
                .first()
            )
        if farthest_row is None:
            for summary in sorted(summaries):
                log.info("cluster %d has %d stations and the mean profile %s", *summary)
            return clustered_df
        # K-means left a cluster empty, so reseed it with the profile farthest from its centre.
        centres = [centres[summary["cluster"]] for summary in sorted(summaries)] + [
            farthest_row["profile"]
        ]


def cluster_profiles(clustered_df: DataFrame) -> DataFrame:
    """Return the station count and mean profile of each cluster."""
    mean_profile = array(*(avg(col("profile")[band]) for band in range(PROFILE_BANDS)))
    return clustered_df.groupBy("cluster").agg(
        count("*").alias("stations"), mean_profile.alias("profile")
    )


def _squared_distance(centre: list[float]) -> Column:
    return sum(
        (col("profile")[band] - fraction) ** 2 for band, fraction in enumerate(centre)
    )
