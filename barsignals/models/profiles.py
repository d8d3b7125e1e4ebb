"""Clustering of tickers by volatility, volume and price, to find groups that could share alert thresholds."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.functions.fixed_point import TICKS_PER_UNIT, to_ticks, unrounded_change
from barsignals.marts.prices import with_previous_close
from barsignals.operators.ordering import apply_ticker_window
from barsignals.sources.scratch import materialize

PROFILE_FEATURES = ("mean_move", "log_volume", "log_price")
NUM_CLUSTERS = 5
MIN_BARS = 20

# Cap each absolute return so that one bad price does not dominate a ticker's profile.
MOVE_CAP = 0.1

# K-means can converge to a poor local optimum. Restart until at most this fraction of the variance is unexplained.
GOOD_FIT_THRESHOLD = 0.5
MAX_STARTS = 5

TICKERS_PER_TASK = 100_000

# A feature whose standard deviation is below this is constant apart from floating-point noise.
_CONSTANT_TOLERANCE = 1e-12


def build_ticker_profiles(bars: DataFrame) -> DataFrame:
    """Compute ``PROFILE_FEATURES`` for each ticker with at least ``MIN_BARS`` valid bars."""
    returns_df = apply_ticker_window(bars, with_previous_close, before=1).withColumns(
        {
            "move": F.abs(unrounded_change("adj_close", "previous_close")),
            "price": to_ticks("adj_close"),
        }
    )
    return (
        returns_df.groupBy("ticker_id")
        .agg(
            F.expr(f"avg(IF(move > {MOVE_CAP}, {MOVE_CAP}D, move)) AS mean_move"),
            F.expr("ln(1 + greatest(avg(volume), 0)) AS log_volume"),
            F.expr(f"ln(avg(price) / {TICKS_PER_UNIT}) AS log_price"),
            F.expr("count(1) AS bars"),
        )
        .filter(f"bars >= {MIN_BARS}")
        .drop("bars")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Assign each ticker a ``cluster`` using k-means on the standardised features."""
    profiles = materialize(profiles)
    num_tickers, *moments = profiles.selectExpr(
        "count(1)",
        *(f"struct(avg({name}), stddev_pop({name}))" for name in PROFILE_FEATURES),
    ).first()
    scaled_features = [
        (F.expr(name) - mean) / stddev
        for name, (mean, stddev) in zip(PROFILE_FEATURES, moments, strict=True)
        if num_tickers and stddev > _CONSTANT_TOLERANCE
    ]
    if not scaled_features:
        return profiles.selectExpr("*", "0 AS cluster")
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # K-means samples initial centroids by row position, so partition and sort by ticker for deterministic results.
    sorted_df = features_df.repartition(
        num_tickers // TICKERS_PER_TASK + 1, "ticker_id"
    ).sortWithinPartitions("ticker_id")
    model = _fit_best_model(
        sorted_df,
        num_clusters,
        good_cost=GOOD_FIT_THRESHOLD * num_tickers * len(scaled_features),
    )
    return model.transform(features_df).drop("features")


def _fit_best_model(
    features_df: DataFrame, num_clusters: int, good_cost: float
) -> KMeansModel:
    candidates = []
    for seed in range(MAX_STARTS):
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.02, predictionCol="cluster"
        ).fit(features_df)
        num_empty_clusters = model.summary.clusterSizes.count(0)
        cost = model.summary.trainingCost
        candidates.append((num_empty_clusters, cost, seed, model))
        if cost == 0 or (not num_empty_clusters and cost <= good_cost):
            break
    return min(candidates)[-1]
