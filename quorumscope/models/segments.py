"""Owner segmentation by size, lifetime and earning consistency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from quorumscope.scratch import materialize
from quorumscope.sources.schemas import OWNER

NUM_SEGMENTS = 5
_SEEDS = range(1, 21)
_MAX_ITERATIONS = 200


def cluster_owners(owner_days: DataFrame, n_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each owner's lifetime metrics and k-means ``segment``, with 1 for the smallest owners.

    Raises ``RuntimeError`` if every seed either fails to converge or leaves a cluster empty
    without fitting the data exactly.
    """
    positive_rewards = when(col("rewards") > 0, col("rewards"))
    owners = materialize(
        owner_days.groupBy(OWNER).agg(
            count("*").alias("days_present"),
            count(positive_rewards).alias("earning_days"),
            zeroifnull(F.sum(positive_rewards)).alias("rewards"),
        )
    )
    size = log1p("rewards")
    features = [size, log("days_present"), col("earning_days") / col("days_present")]
    feature_stats = owners.agg(*map(_feature_stats, features)).first()
    if not any(stats.varies for stats in feature_stats):
        return owners.withColumn("segment", lit(1))

    points = owners.withColumn(
        "features", array_to_vector(array(*map(_standardize, features, feature_stats)))
    )
    # Empty clusters are rare; retry with a new seed unless every owner is already at its centroid.
    for seed in _SEEDS:
        kmeans = KMeans(
            k=n_segments, seed=seed, initSteps=5, maxIter=_MAX_ITERATIONS, tol=1e-3
        )
        model = kmeans.fit(points)
        clustered = model.transform(points)
        mean_sizes = dict(clustered.groupBy("prediction").agg(avg(size)).collect())
        has_enough_clusters = (
            len(mean_sizes) == n_segments or model.summary.trainingCost < 1e-12
        )
        if has_enough_clusters and model.summary.numIter < _MAX_ITERATIONS:
            break
    else:
        raise RuntimeError(f"no k-means start settled on {n_segments} segments")
    clusters_by_size = lit(sorted(mean_sizes, key=mean_sizes.get))
    segment = array_position(clusters_by_size, col("prediction")).cast("int")
    return clustered.select(*owners.columns, segment.alias("segment"))


def _feature_stats(feature: Column) -> Column:
    return struct(
        avg(feature).alias("mean"),
        stddev_pop(feature).alias("deviation"),
        (F.min(feature) < F.max(feature)).alias("varies"),
    )


def _standardize(feature: Column, stats: Row) -> Column:
    return (feature - stats.mean) / stats.deviation if stats.varies else lit(0.0)
