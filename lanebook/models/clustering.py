"""K-means clustering with multiple initializations."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanebook.session import run_concurrently

NUM_INITIALIZATIONS = 3


def with_cluster(
    points: DataFrame,
    features_col: str,
    num_clusters: int,
    num_initializations: int = NUM_INITIALIZATIONS,
) -> DataFrame:
    """Cluster on the array column ``features_col`` and add a ``cluster`` ID. ``points`` should be materialized.

    A single run can converge to a poor local optimum or leave a cluster empty, so the best of several is used.
    """
    num_clusters = min(num_clusters, points.select(features_col).distinct().count())
    if num_clusters < 2:
        return points.withColumn("cluster", F.lit(0))
    vectors = points.withColumn("features", array_to_vector(F.col(features_col)))
    estimators = [
        KMeans(k=num_clusters, seed=seed, initSteps=4, maxIter=100, tol=1e-6)
        for seed in range(num_initializations)
    ]
    best_model = max(
        run_concurrently(
            points.sparkSession,
            *[partial(kmeans.fit, vectors) for kmeans in estimators]
        ),
        key=_model_selection_key,
    )
    return best_model.setPredictionCol("cluster").transform(vectors).drop("features")


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    return (
        sum(size > 0 for size in model.summary.clusterSizes),
        -model.summary.trainingCost,
    )
