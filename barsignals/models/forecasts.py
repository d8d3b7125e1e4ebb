"""Forecasts of the direction and volume of a ticker's next bar.

Both models are fitted with Spark ML across all tickers. Features have no look-ahead and are
clipped, so outliers such as a misplaced decimal point cannot dominate the fit. To prevent leakage,
training uses only the bars whose outcome was known before the holdout period begins.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barsignals.functions.clock import (
    exchange_second_of_day,
    timestamp_literal,
    seconds_between,
)
from barsignals.marts.indicators import LOOKBACK, RSI, VOLATILITY, with_indicators
from barsignals.marts.prices import with_previous_close
from barsignals.operators.ordering import apply_ticker_window
from barsignals.sources.scratch import materialize
from barsignals.sources.warehouse import BAR_KEY

LOG_RETURN = "ln(CAST(adj_close AS DOUBLE) / previous_close)"
LOG_VOLUME = "ln(1 + CAST(greatest(volume, 0) AS DOUBLE))"

# A small ridge penalty keeps the fit well-defined when features are constant or collinear.
_RIDGE = 1e-4
_SESSION_HOURS = range(9, 16)


def direction_forecast(bars: DataFrame, holdout_from: datetime) -> DataFrame:
    """Return ``label`` (1 if the next bar closes higher) and ``p_up`` for each holdout bar that has a next bar."""
    feature_exprs = [
        _clip("move / (volatility_20 + 1e-4)", 3),
        _clip("move_before / (volatility_20 + 1e-4)", 3),
        _clip("signum(move)", 1),
        _clip("rsi_14 / 50 - 1", 1),
        "IF(move = 0, 1, 0) + IF(move_before = 0, 1, 0)",
    ]
    enriched_bars = apply_ticker_window(
        bars, _with_price_features, before=LOOKBACK, after=1
    )
    train_df, holdout_df = _split_train_holdout(
        enriched_bars, feature_exprs, ["label"], holdout_from
    )
    if train_df.isEmpty():
        return holdout_df.selectExpr(*BAR_KEY, "label", "0.5D AS p_up")
    model = LogisticRegression(regParam=_RIDGE, tol=1e-5).fit(train_df)
    return holdout_df.select(
        *BAR_KEY, "label", (1 / (1 + F.exp(-_linear_score(model)))).alias("p_up")
    )


def compute_roc_auc(forecast: DataFrame) -> float:
    """Return the area under the ROC curve of a ``direction_forecast``; 0.5 is chance level."""
    return BinaryClassificationEvaluator(rawPredictionCol="p_up").evaluate(forecast)


def volume_forecast(bars: DataFrame, holdout_from: datetime) -> DataFrame:
    """Return the ``actual``, ``baseline`` and ``predicted`` next log volume for each holdout bar that has a next bar.

    The model predicts the next bar's deviation from the baseline, the 20-bar moving average.
    Session-hour features capture intraday seasonality, but only for tickers with hourly bars.
    """
    volume_cols = ("level", "level_before", "level_a_day_before_next", "level_of_50")
    feature_exprs = [_clip(f"{name} - baseline", 3) for name in volume_cols]
    feature_exprs += [
        f"IF(hour = {hour} AND spacing >= 3600, 1, 0)" for hour in _SESSION_HOURS
    ]
    enriched_bars = apply_ticker_window(
        bars, _with_volume_features, before=LOOKBACK, after=1
    )
    train_df, holdout_df = _split_train_holdout(
        enriched_bars, feature_exprs, ["actual", "baseline"], holdout_from
    )
    if train_df.isEmpty():
        return holdout_df.selectExpr(
            *BAR_KEY, "actual", "baseline", "baseline AS predicted"
        )
    labelled_df = train_df.selectExpr(
        "features", f"{_clip('actual - baseline', 3)} AS label"
    )
    model = LinearRegression(regParam=_RIDGE, solver="normal").fit(labelled_df)
    predicted = F.expr("baseline") + _linear_score(model)
    return holdout_df.select(
        *BAR_KEY, "actual", "baseline", predicted.alias("predicted")
    )


def compute_mean_absolute_errors(
    forecast: DataFrame,
) -> tuple[float | None, float | None]:
    """Return the mean absolute errors of a ``volume_forecast`` and its baseline."""
    return tuple(
        forecast.selectExpr(
            "avg(abs(predicted - actual))", "avg(abs(baseline - actual))"
        ).first()
    )


def _with_price_features(bars: DataFrame, window: WindowSpec) -> DataFrame:
    enriched_bars = with_previous_close(
        with_indicators(bars, window, [RSI, VOLATILITY]), window
    )
    return enriched_bars.selectExpr("*", f"{LOG_RETURN} AS move").withColumns(
        {
            "move_before": F.lag("move").over(window),
            "next_at": F.lead("fetched_at").over(window),
            "label": (F.lead("adj_close").over(window) > F.expr("adj_close")).cast(
                "int"
            ),
        }
    )


def _with_volume_features(bars: DataFrame, window: WindowSpec) -> DataFrame:
    enriched_bars = bars.selectExpr("*", f"{LOG_VOLUME} AS level").withColumns(
        {
            "level_before": F.lag("level").over(window),
            "level_a_day_before_next": F.lag("level", len(_SESSION_HOURS) - 1).over(
                window
            ),
            "level_of_50": F.avg("level").over(window.rowsBetween(-49, 0)),
            "baseline": F.avg("level").over(window.rowsBetween(-19, 0)),
            "previous_at": F.lag("fetched_at").over(window),
            "next_at": F.lead("fetched_at").over(window),
            "actual": F.lead("level").over(window),
        }
    )
    hour = F.floor(exchange_second_of_day("fetched_at") / 3600)
    return enriched_bars.withColumns(
        {"hour": hour, "spacing": seconds_between("previous_at", "fetched_at")}
    )


def _split_train_holdout(
    enriched_bars: DataFrame,
    feature_exprs: Sequence[str],
    outcome_cols: Sequence[str],
    holdout_from: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Assemble the ``features`` vector and split the bars by time into training and holdout sets."""
    feature_cols = [f"feature_{index}" for index in range(len(feature_exprs))]
    cast_exprs = (
        f"CAST({expr} AS FLOAT) AS {name}"
        for expr, name in zip(feature_exprs, feature_cols, strict=True)
    )
    features_df = materialize(
        enriched_bars.filter("next_at IS NOT NULL").selectExpr(
            *BAR_KEY, "next_at", *outcome_cols, *cast_exprs
        )
    )
    examples = features_df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(feature_cols)})"))
    )
    cutoff = timestamp_literal(holdout_from)
    return examples.filter(F.expr("next_at") < cutoff), examples.filter(
        F.expr("fetched_at") >= cutoff
    )


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Build the model's linear predictor as a column expression, which avoids creating a vector per row.

    The last digits of a coefficient depend on task completion order. Coefficients are rounded so
    that the same training data gives the same forecasts.
    """
    terms = (
        f"{weight:.6e} * feature_{index}"
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return F.expr(" + ".join(terms)) + float(f"{model.intercept:.6e}")


def _clip(expr: str, limit: float) -> str:
    return f"greatest(least(coalesce({expr}, 0), {limit}), -{limit})"
