"""Parser for the central bank's JSON responses: a list of series, each with dated observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    expr,
    from_json,
    get,
    lit,
    sha2,
    when,
)

from ratelake.operators.parsing import with_parsed

SERIES_SCHEMA = "array<struct<idSerie string, titulo string, datos array<struct<fecha string, dato string>>>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Replace `body` with `series`, `has_body` and `is_json`.

    `series` is null unless the whole body is valid JSON. Spark's parser ignores content after the
    first value, so the body is wrapped in an array ending in a sentinel that the parser must reach.
    The sentinel holds the body's hash, which the body itself cannot contain.
    """
    body_hash = sha2("body", 256)
    sentinel = concat(lit('{"_end":"'), body_hash, lit('"}'))
    wrapped_json = concat(lit("["), "body", lit(","), sentinel, lit("]"))
    wrapper_schema = f"array<struct<bmx struct<series {SERIES_SCHEMA}>, _end string>>"
    is_object = (array_size("_frame") == 2) & (get("_frame", 1)["_end"] == body_hash)
    trailing_values = F.slice(
        from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    is_single_value = trailing_values.eqNullSafe(array(sentinel))
    return (
        with_parsed(
            payloads,
            _frame=from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS),
        )
        .withColumns(
            {
                "series": when(is_object, expr("_frame[0].bmx.series")),
                "has_body": expr("coalesce(body != '', false)"),
                "is_json": when(is_object, True).otherwise(is_single_value),
            }
        )
        .drop("body", "_frame")
    )
