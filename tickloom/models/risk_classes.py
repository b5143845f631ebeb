"""Cluster stocks into risk classes by volatility and trading volume using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    stddev_samp,
    struct,
)

from tickloom.analytics.stocks import MIN_RETURNS, NOISE_TOLERANCE
from tickloom.operators.indicators import daily_window, with_returns
from tickloom.session import checkpoint_and_count, run_in_parallel


def assign_risk_classes(
    bars: DataFrame, num_classes: int = 3, num_seeds: int = 8
) -> DataFrame:
    """Return each stock's volatility, mean volume and ``cluster``, numbered from 0 by ascending mean volatility.

    K-means can converge to a poor local optimum, so it is run with several seeds and the lowest-cost model is used.
    """
    profiles = (
        with_returns(bars, daily_window())
        .groupBy("symbol")
        .agg(
            stddev_samp("daily_return").alias("volatility"),
            avg("volume").alias("mean_volume"),
            count("daily_return").alias("returns"),
        )
    )
    profiles, num_stocks = checkpoint_and_count(
        profiles.filter(col("returns") >= MIN_RETURNS).drop("returns")
    )
    if not num_stocks:
        return profiles.withColumn("cluster", lit(0))

    features_df = _with_features(profiles)
    fit_jobs = [
        partial(KMeans(k=num_classes, seed=seed, tol=0.01).fit, features_df)
        for seed in range(num_seeds)
    ]
    models = run_in_parallel(bars.sparkSession, fit_jobs)
    predictions = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
    cluster_stats = (
        predictions.groupBy("prediction")
        .agg(avg("volatility").alias("volatility"))
        .collect()
    )
    cluster_order = [
        row.prediction
        for row in sorted(
            cluster_stats, key=lambda row: (row.volatility, row.prediction)
        )
    ]
    cluster = array_position(lit(cluster_order), col("prediction")) - 1
    return predictions.select(*profiles.columns, cluster.cast("int").alias("cluster"))


def _with_features(profiles: DataFrame) -> DataFrame:
    """Add ``features``: standardised logs of volatility and mean volume, since both span orders of magnitude."""
    log_features = [log(col("volatility") + 0.001), log(col("mean_volume") + 1)]
    moments = profiles.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled = [
        (feature - mean) / std if std > NOISE_TOLERANCE else lit(0.0)
        for feature, (mean, std) in zip(log_features, moments)
    ]
    return profiles.withColumn("features", array_to_vector(array(*scaled)))
