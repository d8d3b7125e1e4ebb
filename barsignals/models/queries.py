"""Model jobs over a data folder. Forecast jobs log their evaluation metrics on the holdout period."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barsignals import defaults
from barsignals.marts.queries import staged_prices
from barsignals.models import anomalies, forecasts, profiles

logger = logging.getLogger(__name__)


def next_bar_direction_model(
    spark: SparkSession, folder: str, *, holdout_from: datetime = defaults.HOLDOUT_START
) -> DataFrame:
    """Train a model to predict whether the next bar closes higher, and score the holdout period."""
    forecast = forecasts.direction_forecast(staged_prices(spark, folder), holdout_from)
    logger.info(
        "Held-out area under the ROC curve: %s", forecasts.compute_roc_auc(forecast)
    )
    return forecast


def volume_forecast_model(
    spark: SparkSession, folder: str, *, holdout_from: datetime = defaults.HOLDOUT_START
) -> DataFrame:
    """Train a next-bar volume model and evaluate it against the 20-bar moving average on the holdout period."""
    forecast = forecasts.volume_forecast(staged_prices(spark, folder), holdout_from)
    logger.info(
        "Held-out mean absolute error: model %s, baseline %s",
        *forecasts.compute_mean_absolute_errors(forecast)
    )
    return forecast


def ticker_profile_clusters(
    spark: SparkSession, folder: str, *, clusters: int = profiles.NUM_CLUSTERS
) -> DataFrame:
    """Cluster tickers by mean absolute return, volume and price level."""
    return profiles.cluster_profiles(
        profiles.build_ticker_profiles(staged_prices(spark, folder)), clusters
    )


def learned_bar_anomalies(
    spark: SparkSession, folder: str, *, limit: float = anomalies.SCORE_THRESHOLD
) -> DataFrame:
    """Flag bars whose combination of return, range and volume is anomalous for their ticker."""
    return anomalies.detect_anomalies(staged_prices(spark, folder), limit)
