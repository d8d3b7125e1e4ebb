"""Small synthetic input tables that cover edge cases.

The data is skewed: one ticker has a third of the bars, one bar a third of the feed, and one account most calls.
Boundary values include rounding ties, session open and close times, the DST transition and maximum prices.
"""

import json
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count
from random import Random
from zoneinfo import ZoneInfo

from barsignals import defaults
from barsignals.marts.alerts import ALERT_TYPES
from tests.building import (
    HOUR,
    MICROSECOND,
    at,
    make_feed_row,
    make_stored_bar,
    make_ticker,
)

DAY = timedelta(days=1)
MINUTE = timedelta(minutes=1)
UNLISTED_ID = 99

TICKERS = [
    make_ticker(1, "HOT", sector="Funds"),
    make_ticker(2, "AAA", sector="Tech", industry="Chips"),
    make_ticker(3, "BBB", sector="Tech", industry="Chips", exchange="SIDE"),
    make_ticker(-4, "CCC", sector="Unknown", industry="Chips"),
    make_ticker(5, "FLAT", industry="Chips"),
    make_ticker(6, "GONE", sector="Tech", industry="Chips", is_active=False),
    make_ticker(7, "WILD", sector="All", company_name='Ünïcode, "quoted"'),
    make_ticker(8, "ONE"),
    make_ticker(9, "NEW", market_cap=2**62),
    make_ticker(10, "BAD"),
]
SYMBOLS = [
    *(row["symbol"] for row in TICKERS),
    " AAA",
    "aaa ",
    "gone",
    "",
    "ﬂat",
    "NOPE",
]

# Deliberately malformed or unusual provider values.
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "1,204.50",
    "１２.５",
    "0x10",
    "1d",
    "1_0",
    "-",
    ".",
]
EDGE_CASE_NUMBERS += [
    "0",
    "-3.5",
    " 12.5 ",
    "+.5",
    "5.",
    "1.25e1",
    "1E-2",
    "0.00005",
    "99999999.99995",
    "1e19",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2026-02-30 10:00:00",
    "2026-03-31",
    "2026-03-31 24:00:00",
    "2026-03-31 10:00:00.5",
]
EDGE_CASE_TIMESTAMPS += [
    "2026-03-31T14:30:00Z",
    " 2026-03-31 10:30:00-04:00 ",
    "2026-04-01T00:00:00+05:30",
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    calendar = _generate_calendar()
    stored_bars = _generate_stored_bars(rng, calendar)
    calls = _generate_calls(rng)
    return {
        "tickers": TICKERS,
        "ticker_listings": _generate_listings(rng),
        "watchlists": _generate_watchlists(),
        "market_calendar": calendar,
        "raw_prices": stored_bars,
        "fetch_calls": calls,
        "bar_feed": _generate_feed(rng, calls, stored_bars),
        "backfill_responses": _generate_responses(rng),
        "trades": _generate_trades(rng, calendar),
        "alert_history": _generate_alert_history(rng),
    }


def _generate_calendar() -> list[dict]:
    def new_york_to_utc(day: date, local_time: time) -> datetime:
        return datetime.combine(
            day, local_time, ZoneInfo("America/New_York")
        ).astimezone(ZoneInfo("UTC"))

    days = [date(2026, 2, 17) + index * DAY for index in range(46)]
    early_closes = {date(2026, 3, 13): time(13), date(2026, 3, 19): time(12, 30)}
    return [
        {
            "session_date": day,
            "open_utc": new_york_to_utc(day, time(9, 30)),
            "close_utc": new_york_to_utc(day, early_closes.get(day, time(16))),
        }
        for day in days
        if day.weekday() < 5 and day != date(2026, 3, 11)
    ]


def _generate_stored_bars(rng: Random, calendar: list[dict]) -> list[dict]:
    session_times = [
        day["open_utc"] + hour * HOUR for day in calendar[:-5] for hour in range(7)
    ]
    all_day_times = [at("2026-01-30") + index * 5 * HOUR for index in range(272)]
    burst_times = [
        at("2026-03-17 15:00") + index * MICROSECOND for index in range(1, 230)
    ]

    def generate_random_walk(length: int, max_step: int) -> list[int]:
        cents = [5_000]
        while len(cents) < length:
            cents.append(max(1, cents[-1] + rng.randint(-max_step, max_step)))
        return cents

    base_prices = generate_random_walk(len(session_times), 60)
    prices_by_ticker = {
        1: dict(
            zip(
                sorted(all_day_times + burst_times),
                generate_random_walk(501, 3),
                strict=True,
            )
        ),
        5: dict.fromkeys(session_times[::2], 1_000),
        7: {
            ts: rng.choice([0.01, 0.03, 9_999_999_999.99, 9_999_999_999.97])
            for ts in session_times[-70:]
        },
        8: {session_times[40] + 7 * MINUTE: 700},
        10: dict.fromkeys(session_times[:3], -5),
        UNLISTED_ID: dict(
            zip(session_times[-40:], generate_random_walk(40, 9), strict=True)
        ),
    }
    for peer in (2, 3, -4, 6):
        sample = [
            (ts, cents)
            for ts, cents in zip(session_times, base_prices, strict=True)
            if rng.random() < 0.85
        ]
        prices_by_ticker[peer] = {
            ts: cents + rng.randint(-25, 25)
            for ts, cents in sample[:60] + sample[60 + peer**2 :]
        }

    rows, ids = [], count(1, 3)
    for ticker_id, prices in prices_by_ticker.items():
        for fetched_at, cents in prices.items():
            row = make_stored_bar(
                next(ids), ticker_id, fetched_at, Decimal(str(cents)) / 100
            )
            row["volume"] = rng.choice(
                [0, -7, 10**17] if ticker_id == 7 else [*range(90, 110), 900]
            )
            row["ingested_at"] += rng.choice(
                [*[timedelta(0)] * 20, MICROSECOND, -2 * HOUR, 3 * DAY]
            )
            if rng.random() < 0.012:
                row["ingested_at"] = (
                    defaults.LAST_REFRESH - rng.choice([0, 0, 1]) * MICROSECOND
                )
            if rng.random() < 0.1:
                row[
                    rng.choice(["open", "high", "low", "close", "adj_close", "volume"])
                ] = None
            if rng.random() < 0.05:
                row[rng.choice(["high", "low", "adj_close"])] = Decimal(0)
            rows.append(row)
    rng.shuffle(rows)
    return rows


def _generate_calls(rng: Random) -> list[dict]:
    boundary_times = [
        "2026-03-06 14:29:59",
        "2026-03-06 14:30",
        "2026-03-09 20:00",
        "2026-03-09 20:00:00.5",
    ]
    boundary_times += [
        "2026-03-09 20:00:01",
        "2026-03-11 15:00",
        "2026-03-14 15:00",
        "2026-03-29 23:59:30",
    ]
    boundary_times += ["2026-03-31 23:55", "2026-04-02 18:59"]
    errors = [
        *[None] * 8,
        {"code": 429, "message": "wait"},
        {"code": None, "message": None},
    ]
    rows = []
    for call_id in range(-3, 200):
        run_at = at(rng.choice(boundary_times))
        started_at = run_at + rng.choice([0, 0, 30, 60, 90]) * timedelta(seconds=1)
        rows.append(
            {
                "call_id": call_id,
                "run_at": run_at,
                "run_kind": rng.choice(["scheduled", "manual"]),
                "account": rng.choice(["main", "main", "main", "Main"]),
                "symbol": rng.choice(SYMBOLS),
                "attempt": rng.randint(1, 3),
                "outputsize": 90,
                "started_at": started_at - rng.choice([0, 0, 1]) * MICROSECOND,
                "finished_at": rng.choice([*[started_at] * 9, None]),
                "error": rng.choice(errors),
            }
        )
    return rows


def _generate_provider_bar(
    rng: Random, feed_id: int, symbol: str | None, bar_at: datetime
) -> dict:
    row = make_feed_row(
        feed_id,
        symbol,
        bar_at,
        rng.choice(["50.00", "50.0000", "50.01", "47.125", "0", "-2"]),
    )
    if rng.random() < 0.3:
        row[rng.choice(["open", "high", "low", "close", "volume"])] = rng.choice(
            EDGE_CASE_NUMBERS
        )
    if rng.random() < 0.08:
        row["datetime"] = rng.choice(EDGE_CASE_TIMESTAMPS)
    return row


def _generate_feed(
    rng: Random, calls: list[dict], stored_bars: list[dict]
) -> list[dict]:
    recent_calls = [call for call in calls if call["started_at"] >= at("2026-03-29")]
    delays = [
        -MICROSECOND,
        timedelta(0),
        MINUTE,
        10 * MINUTE,
        10 * MINUTE + MICROSECOND,
        3 * HOUR,
    ]
    rows = []
    for feed_id in range(900):
        call = rng.choice(recent_calls)
        if feed_id % 3 == 0:
            row = _generate_provider_bar(rng, feed_id, "HOT", at("2026-03-30 14:30"))
        else:
            age = rng.randrange(80) * HOUR
            row = _generate_provider_bar(
                rng,
                feed_id,
                call["symbol"],
                call["run_at"].replace(minute=30, second=0) - age,
            )
        if feed_id % 50 == 1:
            row["symbol"] = None
        rows.append(
            {
                **row,
                "call_id": call["call_id"],
                "received_at": call["started_at"] + rng.choice(delays),
            }
        )
    latest_bars = sorted(
        (bar for bar in stored_bars if bar["ticker_id"] == 2),
        key=lambda bar: bar["fetched_at"],
    )[-20:]
    for feed_id, bar in enumerate(latest_bars, 1_000):
        rows.append(
            make_feed_row(
                feed_id,
                "AAA",
                bar["fetched_at"],
                str(bar["close"]),
                volume=str(bar["volume"]),
            )
        )
    rows += rng.sample(rows, 40) + [rows[5]] * 60
    rng.shuffle(rows)
    return rows


def _generate_responses(rng: Random) -> list[dict]:
    def make_valid_body() -> str:
        bars = [
            _generate_provider_bar(
                rng, 0, None, at("2026-03-27 12:30") + rng.randrange(12) * HOUR
            )
            for _ in range(9)
        ]
        fields = [
            "datetime",
            "open",
            "high",
            "low",
            "close",
            rng.choice(["volume", "symbol"]),
        ]
        values = [{name: bar[name] for name in fields} for bar in bars]
        return json.dumps(
            {"meta": {"symbol": "OTHER"}, "values": values, "status": "ok"}
        )

    # Deliberately malformed or unusual response bodies.
    edge_cases = [
        None,
        "",
        "<html>",
        "null",
        "[]",
        make_valid_body()[:-25],
        make_valid_body() + "x",
        f"[{make_valid_body()}]",
    ]
    edge_cases += [
        '{"status":"ok"}',
        '{"status":"ok","values":[]}',
        '{"status":"ok","values":{"a":1}}',
    ]
    edge_cases += [
        '{"status":"OK","values":[{}]}',
        '{"status":"ok","values":[{},null]}',
        '{"status":"error"}',
    ]
    edge_cases += [
        json.dumps({"code": code, "message": "no", "status": "error"})
        for code in (400, 429, 500)
    ]
    bodies = edge_cases + [make_valid_body() for _ in range(40)]
    return [
        {
            "response_id": response_id,
            "symbol": SYMBOLS[response_id % len(SYMBOLS)],
            "requested_at": at("2026-04-01") + rng.randrange(2) * DAY,
            "body": body,
        }
        for response_id, body in enumerate(bodies)
    ]


def _generate_trades(rng: Random, calendar: list[dict]) -> list[dict]:
    boundary_times = [
        day[column] for day in calendar[12:22] for column in ("open_utc", "close_utc")
    ]
    boundary_times += [
        at("2026-03-11 15:00"),
        at("2026-03-14 15:00"),
        at("2026-03-17 16:00"),
        at("2026-01-05"),
    ]
    offsets = [
        timedelta(0),
        -MICROSECOND,
        MICROSECOND,
        *(quarter * 15 * MINUTE for quarter in range(-6, 7)),
    ]
    rows = []
    for trade_id in range(-5, 900):
        traded_at = rng.choice(boundary_times) + rng.choice(offsets)
        hour = traded_at.replace(minute=0, second=0, microsecond=0)
        arrival_times = [
            traded_at,
            traded_at,
            traded_at - 5 * DAY,
            hour + 2 * HOUR,
            hour + 2 * HOUR + MICROSECOND,
        ]
        row = {
            "trade_id": trade_id,
            "symbol": "HOT" if trade_id % 3 == 0 else rng.choice(SYMBOLS),
            "traded_at": traded_at,
            "received_at": rng.choice(arrival_times),
            "price": Decimal(rng.choice([0, *range(4_950, 5_050, 5)])) / 100,
            "shares": rng.choice([0, -5, *range(1, 30), 900]),
            "conditions": rng.choice([None, [], ["odd_lot", None]]),
        }
        if rng.random() < 0.06:
            row[rng.choice(["symbol", "traded_at", "price", "shares"])] = None
        rows.append(row)
    return rows + rng.sample(rows, 60)


def _generate_alert_history(rng: Random) -> list[dict]:
    return [
        {
            "alert_id": alert_id,
            "ticker_id": rng.choice([1, 1, 2, 6, UNLISTED_ID]),
            "alert_type": rng.choice([*ALERT_TYPES, "RSI_OVERSOLD", "volume_spike "]),
            "triggered_at": at("2025-02-03") + rng.randrange(6) * HOUR,
            "metric_value": rng.choice(
                [None, *map(Decimal, ("-0.0001", "0", "100", "100.0001"))]
            ),
            "notified": rng.random() < 0.4,
            "notified_at": rng.choice([None, at("2025-02-04")]),
        }
        for alert_id in [-(2**63), *range(200)]
    ]


def _generate_listings(rng: Random) -> list[dict]:
    return [
        {
            "listing_id": listing_id,
            "symbol": rng.choice([*SYMBOLS, None, "𝒳" * 10, "X" * 11]),
            "company_name": rng.choice(
                [None, "é" * 255, "n" * 256, *[f"Company {listing_id}"] * 5]
            ),
            "exchange": rng.choice([None, "", "MAIN", "MAIN", "SIDE", "E" * 21]),
            "sector": rng.choice([None, "Tech", "s" * 100, "s" * 101]),
            "industry": rng.choice([None, "Chips", "Chips", "i" * 101]),
        }
        for listing_id in rng.sample(range(-50, 200), 150)
    ]


def _generate_watchlists() -> list[dict]:
    symbol_lists = [
        None,
        "",
        ",",
        "HOT,AAA,,AAA, AAA,aaa",
        "GONE,NOPE,NEW,BAD,",
        "WILD,ONE,CCC,HOT",
    ]
    return [
        {"watchlist_id": index, "symbols": symbols}
        for index, symbols in enumerate(symbol_lists)
    ]
