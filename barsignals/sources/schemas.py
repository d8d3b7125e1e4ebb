"""DDL schemas for all external inputs and published marts."""

TICKERS = """
    ticker_id BIGINT NOT NULL, symbol STRING NOT NULL, company_name STRING NOT NULL,
    exchange STRING NOT NULL, sector STRING, industry STRING, market_cap BIGINT,
    is_active BOOLEAN NOT NULL, created_at TIMESTAMP NOT NULL"""

TICKER_LISTINGS = """
    listing_id BIGINT NOT NULL, symbol STRING, company_name STRING, exchange STRING,
    sector STRING, industry STRING"""

WATCHLISTS = "watchlist_id BIGINT NOT NULL, symbols STRING"

MARKET_CALENDAR = """
    session_date DATE NOT NULL, open_utc TIMESTAMP NOT NULL, close_utc TIMESTAMP NOT NULL"""

BAR_KEY = "ticker_id BIGINT NOT NULL, fetched_at TIMESTAMP NOT NULL"

BAR_VALUES = """
    open DECIMAL(12, 4), high DECIMAL(12, 4), low DECIMAL(12, 4), close DECIMAL(12, 4),
    adj_close DECIMAL(12, 4), volume BIGINT"""

RAW_PRICES = (
    f"id BIGINT NOT NULL, {BAR_KEY}, ingested_at TIMESTAMP NOT NULL, {BAR_VALUES}"
)

# The provider sends every value as a string, including numbers and timestamps.
PROVIDER_BAR = (
    "datetime STRING, open STRING, high STRING, low STRING, close STRING, volume STRING"
)

BAR_FEED = f"""
    feed_id BIGINT NOT NULL, call_id BIGINT NOT NULL, received_at TIMESTAMP NOT NULL,
    symbol STRING, {PROVIDER_BAR}"""

BACKFILL_RESPONSES = """
    response_id BIGINT NOT NULL, symbol STRING NOT NULL, requested_at TIMESTAMP NOT NULL,
    body STRING"""

FETCH_CALLS = """
    call_id BIGINT NOT NULL, run_at TIMESTAMP NOT NULL, run_kind STRING NOT NULL,
    account STRING NOT NULL, symbol STRING NOT NULL, attempt INT NOT NULL,
    outputsize INT NOT NULL, started_at TIMESTAMP NOT NULL, finished_at TIMESTAMP,
    error STRUCT<code: INT, message: STRING>"""

TRADES = """
    trade_id BIGINT NOT NULL, symbol STRING, traded_at TIMESTAMP, received_at TIMESTAMP NOT NULL,
    price DECIMAL(12, 4), shares BIGINT, conditions ARRAY<STRING>"""

ALERT_HISTORY = """
    alert_id BIGINT NOT NULL, ticker_id BIGINT NOT NULL, alert_type STRING NOT NULL,
    triggered_at TIMESTAMP NOT NULL, metric_value DECIMAL(12, 4), threshold DECIMAL(12, 4),
    notified BOOLEAN NOT NULL, notified_at TIMESTAMP"""

PRICE_MART = f"{BAR_KEY}, {BAR_VALUES}, daily_return DOUBLE"

INDICATOR_MART = f"""
    {BAR_KEY}, sma_20 DOUBLE, sma_50 DOUBLE, ema_12 DOUBLE, ema_26 DOUBLE, rsi_14 DOUBLE,
    macd_value DOUBLE, macd_signal DOUBLE, bb_upper DOUBLE, bb_middle DOUBLE, bb_lower DOUBLE,
    volume_zscore DOUBLE, volatility_20 DOUBLE"""

ALERT_MART = (
    f"{BAR_KEY}, alert_type STRING NOT NULL, metric_value DOUBLE, threshold DOUBLE"
)
