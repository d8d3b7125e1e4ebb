"""The seven alert rules, evaluated against rounded indicators in a single pass over the bars."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, WindowSpec

from barsignals.marts.indicators import (
    BOLLINGER_BANDS,
    LOOKBACK,
    MACD,
    RSI,
    VOLUME_ZSCORE,
    with_indicators,
)
from barsignals.operators.ordering import apply_ticker_window

OVERBOUGHT = 70
OVERSOLD = 30
VOLUME_SPIKE_THRESHOLD = 3

ALERT_INDICATOR_FAMILIES = (RSI, BOLLINGER_BANDS, VOLUME_ZSCORE, MACD)


@dataclass(frozen=True)
class AlertRule:
    """A SQL predicate on one bar, with the metric column and threshold that its alerts report."""

    alert_type: str
    condition: str
    metric: str | None = None
    threshold: float | None = None


ALERT_RULES = (
    AlertRule("rsi_overbought", f"rsi_14 > {OVERBOUGHT}", "rsi_14", OVERBOUGHT),
    AlertRule("rsi_oversold", f"rsi_14 < {OVERSOLD}", "rsi_14", OVERSOLD),
    AlertRule(
        "volume_spike",
        f"volume_zscore > {VOLUME_SPIKE_THRESHOLD}",
        "volume_zscore",
        VOLUME_SPIKE_THRESHOLD,
    ),
    AlertRule("bb_upper_breach", "adj_close > bb_upper"),
    AlertRule("bb_lower_breach", "adj_close < bb_lower"),
    AlertRule(
        "macd_bullish_cross",
        "prev_histogram < 0 AND macd_histogram > 0",
        "macd_histogram",
        0,
    ),
    AlertRule(
        "macd_bearish_cross",
        "prev_histogram > 0 AND macd_histogram < 0",
        "macd_histogram",
        0,
    ),
)
ALERT_TYPES = tuple(rule.alert_type for rule in ALERT_RULES)
ALERT_COLUMNS = ("ticker_id", "fetched_at", "alert_type", "metric_value", "threshold")

# Matches every bar, so that bars can be counted in the same pass as their alerts.
ALL_BARS_RULE = AlertRule("all_bars", "true")


def build_alert_facts(bars: DataFrame) -> DataFrame:
    """Build the alert mart rows, one per valid bar and matching rule."""
    return apply_alert_rules(evaluate(bars)).selectExpr(*ALERT_COLUMNS)


def evaluate(bars: DataFrame) -> DataFrame:
    """Add the indicators required by the alert rules to valid ``bars``."""
    return apply_ticker_window(bars, with_tested_indicators, before=LOOKBACK)


def with_tested_indicators(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Apply the window transform of ``evaluate``, for jobs that reuse the same sort for their own transforms."""
    return with_indicators(bars, window, ALERT_INDICATOR_FAMILIES)


def apply_alert_rules(
    indicators: DataFrame, rules: tuple[AlertRule, ...] = ALERT_RULES
) -> DataFrame:
    """Explode each bar into one row per matching rule, adding the alert type, metric and threshold."""
    candidates_sql = ", ".join(
        f"IF({rule.condition}, '{rule.alert_type}', NULL)" for rule in rules
    )
    metric_rules = [rule for rule in rules if rule.metric]
    return (
        indicators.selectExpr("*", f"explode(array({candidates_sql})) AS alert_type")
        .filter("alert_type IS NOT NULL")
        .selectExpr(
            "*",
            _value_by_alert_type_sql(
                {rule.alert_type: rule.metric for rule in metric_rules}, "metric_value"
            ),
            _value_by_alert_type_sql(
                {rule.alert_type: rule.threshold for rule in metric_rules}, "threshold"
            ),
        )
    )


def _value_by_alert_type_sql(values: dict[str, object], alias: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{alert_type}' THEN {value}" for alert_type, value in values.items()
    )
    case_sql = f"CASE alert_type {when_clauses} END" if values else "NULL"
    return f"CAST({case_sql} AS DOUBLE) AS {alias}"
