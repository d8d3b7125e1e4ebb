"""Classify the provider's raw JSON responses and parse bars from the successful ones."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.sources import schemas

# Parse array elements as JSON strings first, so one malformed element does not invalidate the rest.
_BODY = "STRUCT<status: STRING, code: INT, message: STRING, values: ARRAY<STRING>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def classify_responses(responses: DataFrame) -> DataFrame:
    """Classify each response to determine whether the request for its symbol should be retried.

    ``ok`` and ``empty`` are successes, ``bad_request`` is a permanent failure, ``server_error`` and
    ``provider_error`` are retryable, and ``malformed`` is anything that is not a complete
    JSON object with a known status.
    """
    is_error = "answer.status = 'error'"
    return _with_parsed_body(responses).selectExpr(
        "response_id",
        "symbol",
        f"""CASE WHEN answer.status = 'ok' THEN IF(array_size(answer.values) > 0, 'ok', 'empty')
                 WHEN {is_error} AND answer.code = 400 THEN 'bad_request'
                 WHEN {is_error} AND answer.code >= 500 THEN 'server_error'
                 WHEN {is_error} THEN 'provider_error'
                 ELSE 'malformed' END AS outcome""",
        f"IF({is_error}, answer.code, NULL) AS error_code",
        f"IF({is_error}, answer.message, NULL) AS error_message",
        "IF(answer.status = 'ok', coalesce(array_size(answer.values), 0), 0) AS bars",
    )


def parse_response_bars(responses: DataFrame) -> DataFrame:
    """Explode successful responses into one row per bar, with string values and a 1-based ``position``."""
    passthrough_columns = [name for name in responses.columns if name != "body"]
    return (
        _with_parsed_body(responses)
        .select(
            *passthrough_columns,
            F.posexplode(F.expr("IF(answer.status = 'ok', answer.values, NULL)")),
        )
        .select(
            *passthrough_columns,
            (F.col("pos") + 1).alias("position"),
            F.from_json("col", schemas.PROVIDER_BAR).alias("bar"),
        )
        .select(*passthrough_columns, "position", "bar.*")
    )


def _with_parsed_body(responses: DataFrame) -> DataFrame:
    """Parse the body into an ``answer`` struct, which is null unless the body is exactly one valid JSON object.

    Spark stops parsing after the first value and ignores trailing text. To detect it, the
    body is parsed as the first element of an array whose second element is a random sentinel
    that the body cannot spoof.
    """
    sentinel = uuid.uuid4().hex
    wrapped_body = F.concat(F.lit("["), "body", F.lit(f',{{"status":"{sentinel}"}}]'))
    parsed = responses.withColumn(
        "_read", F.from_json(wrapped_body, f"ARRAY<{_BODY}>", _STRICT_JSON)
    )
    is_well_formed = f"array_size(_read) = 2 AND get(_read, 1).status = '{sentinel}'"
    return parsed.selectExpr(
        *responses.columns, f"IF({is_well_formed}, _read[0], NULL) AS answer"
    )
