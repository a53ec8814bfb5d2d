"""Multi-feature bisecting k-means using Spark ML."""

from collections.abc import Sequence

from pyspark.ml.clustering import BisectingKMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from tallybrook.functions.literals import literal_array
from tallybrook.functions.vectors import feature_vector


def with_clusters(
    points: DataFrame, features: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Add each distinct point's ``cluster`` and its centroid as the array column ``centre``.

    Points are weighted by ``row_count``, so training iterations do not scan duplicate rows.
    Clusters are numbered from 0 in centroid sort order.
    """
    if points.isEmpty():
        return points.withColumns(
            {"cluster": lit(0), "centre": literal_array([], "double")}
        )
    features_df = points.withColumn("features", feature_vector(*map(col, features)))
    model = BisectingKMeans(k=k, seed=seed, weightCol="row_count").fit(features_df)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    labels = [
        {"cluster": sorted(centroids).index(centroid), "centre": centroid}
        for centroid in centroids
    ]
    label = get(
        literal_array(labels, "struct<cluster int, centre array<double>>"), "prediction"
    )
    return (
        model.transform(features_df)
        .withColumn("_label", label)
        .select(*points.columns, "_label.*")
    )
