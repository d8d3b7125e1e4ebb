"""Tests for parsing provider responses with an unexpected schema or slightly malformed JSON."""

from barsignals.sources import schemas
from barsignals.sources.responses import parse_response_bars, classify_responses
from tests.building import make_df, rows_of


def make_responses_df(spark, bodies):
    rows = (
        {"response_id": response_id, "symbol": "AAA", "body": body}
        for response_id, body in enumerate(bodies)
    )
    return make_df(spark, rows, schemas.BACKFILL_RESPONSES)


def test_classifies_malformed_and_unexpected_bodies(spark):
    malformed = ("malformed", None, None, 0)
    empty = ("empty", None, None, 0)
    # Synthetic response bodies that are intentionally malformed or unusual.
    expected = {
        ' \n{"values": [{}], "code": 500, "message": "m", "status": "ok"}\t': (
            "ok",
            None,
            None,
            1,
        ),
        '{"meta": {"status": "error"}, "values": [1, "a", [2], null], "status": "ok"}': (
            "ok",
            None,
            None,
            4,
        ),
        '{"values": "none", "status": "ok"}': empty,
        '{"values": "", "status": "ok"}': empty,
        '{"values": 7, "status": "ok"}': empty,
        '{"values": {"status": [1]}, "status": "ok"}': empty,
        '{"values": null, "status": "ok"}': empty,
        '{"code": 503, "values": [{}], "status": "error"}': (
            "server_error",
            503,
            None,
            0,
        ),
        '{"code": "busy", "message": "m", "status": "error"}': (
            "provider_error",
            None,
            "m",
            0,
        ),
        '{"code": {"http": 400}, "message": "", "status": "error"}': (
            "provider_error",
            None,
            "",
            0,
        ),
        '{"code": 400.5, "status": "error"}': ("provider_error", None, None, 0),
        '{"Status": "ok", "values": [{}]}': malformed,
        '{"status": ["ok"]}': malformed,
        "{'status': 'ok'}": malformed,
        '{"status": "ok",}': malformed,
        '{"status": "ok", "other": NaN}': malformed,
        '{"status": "ok", "values": [{}]': malformed,
        '{"status": "ok", "values": [{}': malformed,
        '{"status": "ok", "values": [{} {}]}': malformed,
        '{"status": "ok", "values": [{"open": 1.}]}': malformed,
        '{"status": "ok", "values": [{},]}': malformed,
        '{"status": "ok"}{"status": "ok"}': malformed,
        '{"status": "ok"}, {"status": "ok"}': malformed,
        '{"status": "ok"}]': malformed,
        '{"status":"ok","values":[{"open":"1"}]},{"status":"end of body"}] junk': malformed,
        '"ok"': malformed,
    }
    actual = rows_of(
        classify_responses(make_responses_df(spark, expected)), "response_id"
    )
    assert {
        body: tuple(row.values())[2:]
        for body, row in zip(expected, actual, strict=True)
    } == expected


def test_invalid_array_element_does_not_affect_other_elements(spark):
    # Synthetic array elements that cover parsing edge cases.
    elements = [
        r'{"open": " 1.50é", "Close": "2"}',
        "7",
        '{"open": "null", "close": "", "extra": {"a": []}}',
    ]
    elements += [
        '{"high": {"a": 1}, "close": "3", "open": null}',
        '{"open": "4", "note": 1, "note": 2}',
    ]
    bars = parse_response_bars(
        make_responses_df(
            spark, [f'{{"values": [{", ".join(elements)}], "status": "ok"}}']
        )
    )
    assert [
        (row["position"], row["open"], row["close"])
        for row in rows_of(bars, "position")
    ] == [
        (1, " 1.50é", None),
        (2, None, None),
        (3, "null", ""),
        (4, None, "3"),
        (5, "4", None),
    ]
