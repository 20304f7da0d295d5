"""K-means clustering of playlists by audio features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from kindred.operators.catalog import AUDIO_FEATURES, describe_playlists, distance
from kindred.plans.scratch import materialize_with_count, write_table


def cluster_by_audio_features(
    playlists: DataFrame,
    catalog: DataFrame,
    centroids_path: str,
    num_clusters: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Assign each playlist with usable audio features a cluster (`segment`) and its `distance` to the centroid.

    A centroid is the mean audio feature vector of its cluster. The centroids are saved as a table at `centroids_path`.
    """
    profiles = describe_playlists(playlists, catalog).filter("with_audio > 0")
    features, count = materialize_with_count(
        profiles.selectExpr("pid", "with_audio AS usable_tracks", "sound")
    )
    clustered = features.withColumn("segment", lit(0))
    if count > 1:
        points = features.withColumn("features", array_to_vector("sound"))
        clustered = (
            KMeans(k=num_clusters, seed=seed, maxIter=30, predictionCol="segment")
            .fit(points)
            .transform(points)
        )

    mean_exprs = ", ".join(f"avg(sound[{i}])" for i in range(len(AUDIO_FEATURES)))
    centroids = write_table(
        clustered.groupBy("segment").agg(expr(f"array({mean_exprs}) AS centre")),
        centroids_path,
    )
    return clustered.join(broadcast(centroids), "segment").select(
        "pid", "usable_tracks", "segment", distance("sound", "centre").alias("distance")
    )
