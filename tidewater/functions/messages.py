"""Encoding and decoding of trip-event messages.

A message value is UTF-8 JSON holding one object with six fields. Decoding works on
whole columns with built-in expressions: the bytes are checked for valid UTF-8, the six
fields are parsed as ``VARIANT`` values (which keep each field's JSON type), and every
field is then tested for presence and type before it is converted. No Python runs
per message.

Landing rules for a message:

* ``not_json``      - the value is NULL, not valid UTF-8, or not one JSON object;
* ``missing_field`` - one of the six fields is absent (an explicit null is present);
* ``bad_type``      - a non-null field does not convert: ``trip_id`` and
  ``passenger_count`` must be JSON integers that fit an int; ``status`` and ``zone``
  JSON strings; ``amount`` a JSON number or a string holding a decimal number;
  ``pickup_datetime`` ISO-8601 text with ``T`` or a space before the time, up to six
  fraction digits and an optional trailing ``Z`` (dropped, wall clock kept).

Everything else lands; the first matching reason wins. Extra fields are ignored, also
repeated ones; of a repeated required field the last value counts. Text is kept exactly
(case, spaces, Unicode).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.sources.schemas import TRIP_EVENT_FIELDS

# JSON types (as named by schema_of_variant) that hold a whole number.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Decimal number text accepted for a string amount.
AMOUNT_TEXT = "^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *$"
# ISO-8601 wall-clock text accepted for pickup_datetime.
PICKUP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z?$"
# JSON writer options: keep NULL fields, write wall-clock times with six fraction digits.
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_PARSED = "_json"


def _parsed_object(value_col: str, schema: str) -> Column:
    """The value read by a schema; NULL unless it is valid UTF-8 holding one JSON object.

    The parser reads only the first value of a text; as the sole element of an array the
    text must be one whole value.
    """
    v = f"`{value_col}`"
    text = f"trim(both ' \\t\\n\\r' from cast({v} as string))"
    return F.expr(
        f"case when {v} is not null and is_valid_utf8({v}) "
        f"and startswith({text}, '{{') and json_array_length(concat('[', {text}, ']')) = 1 "
        f"then from_json({text}, '{schema}') end"
    )


def object_fields(value_col: str) -> Column:
    """All fields of a message by name, as VARIANT values; a repeated field has several entries."""
    return _parsed_object(value_col, "map<string, variant>")


def _value_of(name: str) -> str:
    return f"`_v_{name}`"


def _text_of(name: str) -> str:
    return f"try_variant_get({_value_of(name)}, '$', 'string')"


def _reason(complete: bool) -> Column:
    ints = ", ".join(f"'{t}'" for t in INTEGER_TYPES)
    missing = " or ".join(f"`_t_{f}` is null" for f in TRIP_EVENT_FIELDS) if complete else "false"

    def given(f: str) -> str:
        return f"`_t_{f}` <> 'VOID'"

    bad = [
        f"({given('trip_id')} and (`_t_trip_id` not in ({ints}) or trip_id is null))",
        f"({given('passenger_count')} and (`_t_passenger_count` not in ({ints}) or passenger_count is null))",
        f"({given('status')} and `_t_status` <> 'STRING')",
        f"({given('zone')} and `_t_zone` <> 'STRING')",
        f"({given('amount')} and not ("
        f"(`_t_amount` = 'STRING' and regexp_like({_text_of('amount')}, '{AMOUNT_TEXT}') and amount is not null)"
        f" or `_t_amount` like 'DECIMAL%' or `_t_amount` in ('DOUBLE', 'FLOAT', {ints})))",
        f"({given('pickup_datetime')} and not (`_t_pickup_datetime` = 'STRING' "
        f"and regexp_like({_text_of('pickup_datetime')}, '{PICKUP_TEXT}') and pickup_datetime is not null))",
    ]
    return F.expr(
        f"case when {_PARSED} is null then 'not_json' "
        f"when {missing} then 'missing_field' "
        f"when {' or '.join(bad)} then 'bad_type' end"
    )


def decode_messages(messages: DataFrame, value_col: str = "value", complete: bool = True) -> DataFrame:
    """Adds the six event fields and ``reason`` (NULL when the message lands).

    With ``complete=False`` absent fields are no reason to reject a message: an absent zone
    is taken from the message's key (NULL if that is not UTF-8 text), others are NULL.

    Works on a batch or a streaming frame; all other columns are kept. Field values
    are meaningful only on rows whose ``reason`` is NULL. The text is parsed once and
    each field's value is taken out of the parsed object once; its JSON type and
    converted value are then read from that small value.
    """
    fields = ", ".join(f"{name} variant" for name in TRIP_EVENT_FIELDS)
    parsed = messages.withColumn(_PARSED, _parsed_object(value_col, fields))
    values = parsed.select(
        "*", *[F.col(f"{_PARSED}.{f}").alias(f"_v_{f}") for f in TRIP_EVENT_FIELDS]
    )
    types = {f"_t_{f}": F.expr(f"schema_of_variant({_value_of(f)})") for f in TRIP_EVENT_FIELDS}
    fields = {
        "trip_id": F.expr(f"try_variant_get({_value_of('trip_id')}, '$', 'int')"),
        "status": F.expr(_text_of("status")),
        "zone": F.expr(_text_of("zone")),
        "passenger_count": F.expr(f"try_variant_get({_value_of('passenger_count')}, '$', 'int')"),
        "amount": F.expr(
            f"case when `_t_amount` = 'STRING' then try_cast(trim({_text_of('amount')}) as double) "
            f"else try_variant_get({_value_of('amount')}, '$', 'double') end"
        ),
        "pickup_datetime": F.expr(
            f"try_cast(regexp_replace({_text_of('pickup_datetime')}, 'Z$', '') as timestamp_ntz)"
        ),
    }
    if not complete:
        key = F.when(F.is_valid_utf8("key"), F.col("key").cast("string"))
        fields["zone"] = F.when(F.col("_t_zone").isNull(), key).otherwise(fields["zone"])
    decoded = values.withColumns(types).withColumns(fields).withColumn("reason", _reason(complete))
    return decoded.drop(_PARSED, *types.keys(), *[f"_v_{f}" for f in TRIP_EVENT_FIELDS])


def encode_json(*columns: str) -> Column:
    """Record -> JSON text: every named column, NULLs written as null, times with six fraction digits."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)
