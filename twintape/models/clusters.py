"""Cluster pairs with similar data quality issues."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twintape.functions.candles import is_flat
from twintape.functions.numbers import relative_deviation
from twintape.models.linear import settled
from twintape.storage.scratch import materialize

_FEATURE_COLUMNS = ["apart_share", "flat_share", "target_volume_share"]
# Relative deviation above which the venues' closes count as divergent.
_DEVIATION_THRESHOLD = 0.01
# A single k-means run often converges to a poor local optimum.
_KMEANS_RUNS = 3


def build_pair_profiles(aligned: DataFrame) -> DataFrame:
    """Compute each pair's rate of divergent closes, rate of flat target candles and target volume share."""
    is_divergent = (
        relative_deviation("close_anchor", "close_target") > _DEVIATION_THRESHOLD
    )
    target_volume = F.sum("volume_target")
    volume_share = F.try_divide(target_volume, target_volume + F.sum("volume_anchor"))
    return aligned.groupBy("key_name").agg(
        (F.count_if(is_divergent) / F.count("*")).alias("apart_share"),
        (F.count_if(is_flat("_target")) / F.count("*")).alias("flat_share"),
        F.zeroifnull(volume_share).alias("target_volume_share"),
    )


def assign_clusters(
    profiles: DataFrame, num_clusters: int, seed: int, num_partitions: int = 16
) -> DataFrame:
    """Add a `cluster_id` by fitting k-means to the standardised features across `num_partitions` partitions."""
    profiles = materialize(profiles)
    if profiles.count() < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    stages = [
        VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="traits"),
        StandardScaler(inputCol="traits", outputCol="features", withMean=True),
    ]
    features = Pipeline(stages=stages).fit(profiles).transform(profiles)
    # k-means samples initial centroids per partition, so repartition and sort to be independent of the input layout.
    repartitioned = features.repartition(
        num_partitions, "key_name"
    ).sortWithinPartitions("key_name")
    k_means = KMeans(k=num_clusters, maxIter=50, predictionCol="cluster_id")
    models = (
        k_means.setSeed(seed + run).fit(repartitioned) for run in range(_KMEANS_RUNS)
    )
    best_model = min(models, key=lambda model: settled(model.summary.trainingCost))
    return best_model.transform(features).select(*profiles.columns, "cluster_id")
