"""Parse landed API responses, stored one per row with an ``http_status`` and a JSON ``body``.

A response wraps its records in one top-level array. Bad responses never fail a job: HTTP errors,
truncated bodies and invalid JSON produce no records and are reported by ``classify_responses``.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    when,
    zip_with,
)

from furrow.functions.columns import ColumnOrName
from furrow.functions.labels import case_when

HTTP_OK = 200

# Key for the envelope that wraps a body. It is random so that no body can spoof the envelope.
_SENTINEL = f"seal_{secrets.token_hex(16)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": f"{_SENTINEL}_broken",
}


def _parse_json_body(fields: str, body: ColumnOrName = "body") -> Column:
    """Parse the body as a struct; null unless it is exactly one JSON object matching ``fields``.

    ``from_json`` stops after the first value and returns partial results for malformed input. To
    detect both cases, the body is wrapped in an array with a trailing sentinel, and is valid only
    if the sentinel is parsed as the second element.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), body, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = f"{_SENTINEL} array<struct<{fields}, {_SENTINEL} boolean>>, {_SENTINEL}_broken string"
    valid_envelopes = F.filter(
        array(from_json(envelope, schema, _STRICT_JSON_OPTIONS)),
        lambda x: get(x[_SENTINEL], 1)[_SENTINEL] & x[f"{_SENTINEL}_broken"].isNull(),
    )
    return get(get(valid_envelopes, 0)[_SENTINEL], 0)


def _parse_json_array(
    array_field: str, element_type: str, body: ColumnOrName = "body"
) -> Column:
    return _parse_json_body(f"`{array_field}` array<{element_type}>", body)[array_field]


def explode_responses(
    responses: DataFrame, array_field: str, schema: str, keep: Sequence[str]
) -> DataFrame:
    """Explode each valid response's ``array_field`` into one row per object, using ``schema``.

    Fields must be ``string`` or ``variant``, which accept any JSON value. Each body is parsed
    once, falling back to per-element parsing only if the array contains non-object values.
    """
    # Parsed as a string, an object is indistinguishable from a string that contains one. Mask the
    # leading brace of strings in a copy of the body, so that only real objects start with one.
    masked_body = regexp_replace("body", r'"(\{|\\u007[bB])', '"_')
    fallback_records = zip_with(
        _parse_json_array(array_field, "string"),
        _parse_json_array(array_field, "string", masked_body),
        lambda text, masked: when(
            masked.startswith("{"), from_json(text, schema, _STRICT_JSON_OPTIONS)
        ),
    )
    records = array_compact(
        coalesce(_parse_json_array(array_field, f"struct<{schema}>"), fallback_records)
    )
    return responses.where(col("http_status") == HTTP_OK).select(*keep, inline(records))


def classify_responses(
    responses: DataFrame, array_field: str, keep: Sequence[str]
) -> DataFrame:
    """Return each response's ``status`` (failed, corrupt, empty or loaded) and ``record_count``."""
    is_http_ok = col("http_status").eqNullSafe(HTTP_OK)
    record_count = when(
        is_http_ok, array_size(_parse_json_array(array_field, "string"))
    )
    status = case_when(
        {
            "failed": ~is_http_ok,
            "loaded": col("record_count") > 0,
            "corrupt": _parse_json_body(f"`{array_field}` string").isNull(),
        },
        default="empty",
    )
    counts_df = responses.withColumn(
        "record_count", coalesce(record_count, lit(0)).cast("bigint")
    )
    return counts_df.select(*keep, status.alias("status"), "record_count")
