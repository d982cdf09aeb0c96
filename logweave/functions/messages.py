"""Message payloads: JSON encoding of lines and records, and their decoding.

Decoding uses Spark's VARIANT parser for escapes (``\\uXXXX`` with surrogate
pairs, ``\\"``, ``\\\\``, ``\\n``); a strict pattern first checks that the whole
payload is exactly one JSON string, because the parser stops after the first
value and would accept trailing text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.extract import strip_line_end

# JSON insignificant white space.
_WS = r"[ \t\n\r]*+"
# Exactly one JSON string, with optional surrounding white space.
JSON_STRING_PATTERN = (
    r"\A" + _WS + r'"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"' + _WS + r"\z"
)
# A bare JSON scalar other than a string: number, true, false or null.
JSON_SCALAR_PATTERN = r"\A" + _WS + r"(?:-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)" + _WS + r"\z"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: Column | str) -> Column:
    """The payload as text when it is valid UTF-8, else NULL."""
    text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_payload(value: Column | str) -> Column:
    """The payload as a VARIANT; NULL for NULL, invalid UTF-8 or invalid JSON."""
    return F.try_parse_json(payload_text(value))


END_MARKER = "-end of payload-"
# A JSON string inside a payload, and what Spark's JSON functions take outside strings though JSON does not.
_INNER_STRING = r'"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_NOT_JSON = r"['\x00-\x08\x0B\x0C\x0E-\x1F]"


def is_object_with_repeated_keys(text: Column, parsed: Column) -> Column:
    """Whether a payload that has no VARIANT is an object all the same: VARIANT takes no key twice."""
    listed = F.concat(F.lit("["), text, F.lit(f',"{END_MARKER}"]'))
    alone = (F.get_json_object(listed, "$[1]") == END_MARKER) & (F.json_array_length(listed) == 2)
    strict = ~F.regexp_replace(text, _INNER_STRING, "0").rlike(_NOT_JSON)
    return parsed.isNull() & text.rlike(r"\A[ \t\n\r]*+\{") & F.coalesce(alone & strict, F.lit(False))


def payload_kind(value: Column | str) -> Column:
    """``null``, ``not_json``, ``log_line`` (a JSON string), ``chat_message`` (an object) or ``other_json``."""
    value = _col(value)
    text = payload_text(value)
    parsed = F.try_parse_json(text)
    schema = F.schema_of_variant(parsed)
    # Parsing stops after the first value. Followed by a marker in an array, the
    # payload is one value only if the marker comes second.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARKER}"]')))
    alone = F.try_variant_get(listed, "$[1]", "string") == END_MARKER
    single = (
        F.when(schema == "STRING", text.rlike(JSON_STRING_PATTERN))
        .when(schema.startswith("OBJECT") | schema.startswith("ARRAY"), alone)
        .otherwise(text.rlike(JSON_SCALAR_PATTERN))
    )
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(is_object_with_repeated_keys(text, parsed), F.lit("chat_message"))
        .when(parsed.isNull() | ~F.coalesce(single, F.lit(False)), F.lit("not_json"))
        .when(schema == "STRING", F.lit("log_line"))
        .when(schema.startswith("OBJECT"), F.lit("chat_message"))
        .otherwise(F.lit("other_json"))
    )


def decode_line(value: Column | str) -> Column:
    """The log line carried by a JSON-string payload, without one final terminator.

    NULL for NULL payloads, invalid UTF-8, and JSON that is not exactly one
    string (numbers, null, arrays, objects, truncated JSON, plain text).
    """
    text = payload_text(value)
    line = F.try_variant_get(F.try_parse_json(text), "$", "string")
    return F.when(text.rlike(JSON_STRING_PATTERN), strip_line_end(line))


def _typed_field(field: Column, type_names: tuple[str, ...], spark_type: str) -> Column:
    return F.when(F.schema_of_variant(field).isin(*type_names), F.try_variant_get(field, "$", spark_type))


def chat_fields(value: Column | str) -> list[Column]:
    """``user_id``, ``recipient_id`` (JSON integers) and ``message`` (a JSON string).

    Keys are matched case-sensitively; a missing key or a value of another JSON
    type gives NULL for that field only. Of a repeated key the last value counts.
    """
    # Only these three become a VARIANT, so that keys may repeat elsewhere in the object.
    parsed = F.from_json(payload_text(value), "user_id variant, recipient_id variant, message variant")
    return [
        _typed_field(parsed["user_id"], _INTEGER_TYPES, "int").alias("user_id"),
        _typed_field(parsed["recipient_id"], _INTEGER_TYPES, "int").alias("recipient_id"),
        _typed_field(parsed["message"], ("STRING",), "string").alias("message"),
    ]


def encode_line(line: Column | str) -> Column:
    """A line as UTF-8 JSON of one string: the line followed by one ``\\n``."""
    text = F.concat(_col(line), F.lit("\n"))
    return F.to_json(text.cast("variant")).cast("binary")


def encode_record(*cols: Column | str) -> Column:
    """A record as UTF-8 JSON of an object keyed by the column names."""
    return F.to_json(F.struct(*[_col(c) for c in cols])).cast("binary")
