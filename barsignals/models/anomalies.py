"""Multivariate anomaly detection on each ticker's return, range and volume.

The rule-based alerts check one feature at a time, so they miss rare combinations of values that
are not extreme individually, such as a wide range on low volume. This model estimates a mean
vector and covariance matrix per ticker and scores each bar by its squared Mahalanobis distance.
Extreme outliers would inflate the covariances and mask other anomalies, so the model is refitted
without the bars whose leave-one-out score exceeds the threshold.

Every bar is scored on its non-null features. Each ticker's variances are shrunk towards a
cross-ticker prior, which makes even the shortest history usable.

Fitting is a plain aggregation and scoring is a column expression, so ticker skew is not a problem.
The fit uses each ticker's full history: results are retrospective, not a live signal.
"""

from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from barsignals.marts.alerts import ALERT_RULES
from barsignals.marts.indicators import (
    BOLLINGER_BANDS,
    LOOKBACK,
    VOLUME_ZSCORE,
    with_indicators,
)
from barsignals.marts.prices import with_previous_close
from barsignals.models.forecasts import LOG_RETURN, LOG_VOLUME
from barsignals.operators.joins import join_dimension
from barsignals.operators.ordering import apply_ticker_window
from barsignals.sources.scratch import materialize
from barsignals.sources.warehouse import BAR_KEY

# Minimum standard deviation per feature, which keeps scores finite for a constant series.
FEATURE_SCALES = {"log_return": 1e-4, "log_range": 1e-4, "log_volume": 1e-2}

# One in a thousand bars would score higher if the three features were jointly normal.
SCORE_THRESHOLD = 16.27

# Weight of the prior variances, as an equivalent number of observed bars.
PRIOR_BARS = 3

_FEATURE_PAIRS = list(combinations(range(len(FEATURE_SCALES)), 2))

# Alert rules triggered by a single outlier bar rather than by a trend.
_OUTLIER_ALERTS = ("volume_spike", "bb_upper_breach", "bb_lower_breach")


def detect_anomalies(bars: DataFrame, threshold: float = SCORE_THRESHOLD) -> DataFrame:
    """Return the valid bars whose ``score`` exceeds ``threshold``.

    ``main_measure`` is the feature with the largest absolute z-score. ``missed_by_rules`` is true if
    the bar triggered neither a volume spike nor a band breach alert. ``log_return`` is null for a
    ticker's first bar, and ``log_range`` is null unless both high and low are positive.
    """
    enriched_bars = apply_ticker_window(bars, _with_features, before=LOOKBACK)
    features_df = materialize(
        enriched_bars.selectExpr(*BAR_KEY, *FEATURE_SCALES, "missed_by_rules")
    )
    initial_moments = materialize(_compute_moments(features_df))
    # Leave-one-out correction: in a short history, an outlier's own contribution to the scatter would mask it.
    leverage_expr = f"score * bars / greatest(bars - 1, 1) / (bars - 1 + {PRIOR_BARS})"
    inliers = _with_anomaly_score(features_df, _fit(initial_moments)).filter(
        f"score <= {threshold} * (1 - {leverage_expr})"
    )
    model = _fit(
        materialize(_coalesce_moments(_compute_moments(inliers), initial_moments))
    )
    zscore_structs = ", ".join(
        f"struct(abs(d{index}) / sqrt(c{index}{index}) AS size, '{name}' AS name)"
        for index, name in enumerate(FEATURE_SCALES)
    )
    return (
        _with_anomaly_score(features_df, model)
        .filter(f"score > {threshold}")
        .selectExpr(
            *BAR_KEY,
            *FEATURE_SCALES,
            "score",
            f"greatest({zscore_structs}).name AS main_measure",
            "missed_by_rules",
        )
    )


def _with_features(bars: DataFrame, window: WindowSpec) -> DataFrame:
    alert_condition = " OR ".join(
        rule.condition for rule in ALERT_RULES if rule.alert_type in _OUTLIER_ALERTS
    )
    return with_previous_close(
        with_indicators(bars, window, [BOLLINGER_BANDS, VOLUME_ZSCORE]), window
    ).selectExpr(
        "*",
        f"{LOG_RETURN} AS log_return",
        "ln(high) - ln(low) AS log_range",
        f"{LOG_VOLUME} AS log_volume",
        f"({alert_condition}) IS NOT TRUE AS missed_by_rules",
    )


def _compute_moments(features_df: DataFrame) -> DataFrame:
    """Compute each ticker's row count ``bars``, feature counts ``n<i>``, means ``m<i>`` and scatter ``s<i><j>``.

    Nulls are imputed with the mean, which keeps the scatter matrix positive semi-definite.
    """
    counts = [f"count({name}) AS n{index}" for index, name in enumerate(FEATURE_SCALES)]
    means = [f"avg({name}) AS m{index}" for index, name in enumerate(FEATURE_SCALES)]
    scatters = [
        f"""nvl(regr_sxy({y}, {x}) + regr_count({y}, {x})
                * (regr_avgx({y}, {x}) - avg({x})) * (regr_avgy({y}, {x}) - avg({y})), 0) AS s{i}{j}"""
        for (i, x), (j, y) in combinations_with_replacement(
            enumerate(FEATURE_SCALES), 2
        )
    ]
    return features_df.groupBy("ticker_id").agg(
        *map(F.expr, ["count(1) AS bars", *counts, *means, *scatters])
    )


def _compute_prior_variances(moments: DataFrame) -> list[float]:
    """Return the geometric mean of each feature's variance across tickers, which is robust to a few outliers."""
    geometric_means = (
        f"nvl(exp(avg(IF(n{i} > 1, ln(s{i}{i} / (n{i} - 1) + {min_stddev**2}D), NULL))), 0)"
        for i, min_stddev in enumerate(FEATURE_SCALES.values())
    )
    return list(moments.selectExpr(*geometric_means).first())


def _coalesce_moments(preferred: DataFrame, fallback: DataFrame) -> DataFrame:
    """Return each ticker's ``preferred`` moments, or its ``fallback`` if that has a feature they lack."""
    fallback_structs = fallback.selectExpr("ticker_id", "struct(*) AS spare")
    joined_df = fallback_structs.join(
        preferred.selectExpr("ticker_id", "struct(*) AS best"), "ticker_id", "left"
    )
    has_same_features = " AND ".join(
        f"sign(spare.n{index}) = sign(best.n{index})"
        for index in range(len(FEATURE_SCALES))
    )
    return joined_df.selectExpr(f"inline(array(IF({has_same_features}, best, spare)))")


def _fit(moments: DataFrame) -> DataFrame:
    """Estimate each ticker's means ``m<i>`` and shrunk covariances ``c<i><j>``."""
    prior_variances = _compute_prior_variances(moments)
    weights = [
        f"(greatest(n{index} - 1, 0) + {PRIOR_BARS}D)"
        for index in range(len(FEATURE_SCALES))
    ]
    variances = [
        f"(s{i}{i} + {PRIOR_BARS * prior_variances[i]}D) / {weights[i]} + {min_stddev**2}D AS c{i}{i}"
        for i, min_stddev in enumerate(FEATURE_SCALES.values())
    ]
    covariances = [
        f"s{i}{j} / sqrt({weights[i]} * {weights[j]}) AS c{i}{j}"
        for i, j in _FEATURE_PAIRS
    ]
    return moments.selectExpr(
        "ticker_id",
        "bars",
        *(f"m{i}" for i in range(len(FEATURE_SCALES))),
        *variances,
        *covariances,
    )


def _with_anomaly_score(features_df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``score``: the sum of squared standardised residuals, each conditional on the preceding features.

    A null feature contributes zero and is treated as uncorrelated with the others.
    """
    feature_cols = list(FEATURE_SCALES)
    masked_covariances = {
        f"c{i}{j}": F.expr(f"nvl2({feature_cols[i]} + {feature_cols[j]}, c{i}{j}, 0)")
        for i, j in _FEATURE_PAIRS
    }
    joined_df = join_dimension(features_df, model, "ticker_id").withColumns(
        masked_covariances
    )
    return joined_df.selectExpr(
        "*",
        *(
            f"nvl({name} - m{index}, 0) AS d{index}"
            for index, name in enumerate(FEATURE_SCALES)
        ),
        "c11 - c01 * c01 / c00 AS range_variance",
        "c12 - c01 * c02 / c00 AS link",
        "c22 - c02 * c02 / c00 - link * link / range_variance AS volume_variance",
        "d1 - d0 * c01 / c00 AS range_surprise",
        "d2 - d0 * c02 / c00 - range_surprise * link / range_variance AS volume_surprise",
        """d0 * d0 / c00 + range_surprise * range_surprise / range_variance
           + volume_surprise * volume_surprise / volume_variance AS score""",
    )
