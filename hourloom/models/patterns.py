"""Cluster users by the time of day at which they start their entries, using MLlib's k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.models.features import NUM_DAY_BANDS, day_band

BAND_COLUMNS = [f"band_{n}" for n in range(NUM_DAY_BANDS)]

Centres = list[tuple[float, ...]]


def build_day_profiles(
    entries: DataFrame, timezone: str, min_entries: int = 20
) -> DataFrame:
    """Compute the fraction of entries starting in each day band, for each user with at least `min_entries` entries."""
    entry_bands = entries.select("user_id", day_band(timezone).alias("band"))
    fractions = [
        (F.count_if(F.col("band") == n) / F.count("*")).alias(name)
        for n, name in enumerate(BAND_COLUMNS)
    ]
    profiles = entry_bands.groupBy("user_id").agg(
        F.count("*").alias("entries"), *fractions
    )
    return profiles.filter(F.col("entries") >= min_entries)


def _squared_distances(centres: Centres) -> Column:
    """Return an array of squared Euclidean distances from a profile to each centre."""
    return F.array(
        *[
            sum((F.col(name) - value) ** 2 for name, value in zip(BAND_COLUMNS, centre))
            for centre in centres
        ]
    )


def fit_centres(profiles: DataFrame, n_clusters: int = 4, starts: int = 2) -> Centres:
    """Return `n_clusters` centres from the best of `starts` k-means runs; fewer if there are fewer distinct profiles."""
    distinct_profiles = (
        profiles.select(*BAND_COLUMNS).distinct().limit(n_clusters + 1).collect()
    )
    if len(distinct_profiles) <= n_clusters:
        return sorted(tuple(row) for row in distinct_profiles)
    features = profiles.select(
        array_to_vector(F.array(*BAND_COLUMNS)).alias("features")
    )
    models = [
        KMeans(k=n_clusters, seed=seed, maxIter=100, tol=1e-6).fit(features)
        for seed in range(starts)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centres_with_sizes = zip(
        best_model.clusterCenters(), best_model.summary.clusterSizes
    )
    centres = [tuple(map(float, centre)) for centre, size in centres_with_sizes if size]
    # K-means can leave a cluster empty; reseed it with the profile farthest from its nearest centre.
    while len(centres) < n_clusters:
        centres.append(
            tuple(
                profiles.orderBy(F.desc(F.array_min(_squared_distances(centres))))
                .select(*BAND_COLUMNS)
                .first()
            )
        )
    return sorted(centres)


def centres_to_df(spark: SparkSession, centres: Centres) -> DataFrame:
    """Convert the centres to a DataFrame with one row per `cluster_id`."""
    centres_array = F.lit([list(centre) for centre in centres]).cast(
        "array<array<double>>"
    )
    centres_df = spark.range(0, 1, numPartitions=1).select(
        F.posexplode(centres_array).alias("cluster_id", "centre")
    )
    return centres_df.select(
        "cluster_id",
        *[F.col("centre")[n].alias(name) for n, name in enumerate(BAND_COLUMNS)],
    )


def assign_clusters(profiles: DataFrame, centres: Centres) -> DataFrame:
    """Add `cluster_id`, the index of the nearest centre."""
    if not centres:
        return profiles.withColumn("cluster_id", F.lit(None).cast("int"))
    nearest_index = F.array_position("distances", F.array_min("distances")) - 1
    with_distances = profiles.withColumn("distances", _squared_distances(centres))
    return with_distances.withColumn("cluster_id", nearest_index.cast("int")).drop(
        "distances"
    )
