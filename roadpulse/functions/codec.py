"""JSON codec for sensor messages, as Spark column expressions.

Decoding follows the summary job's rules: the payload is one UTF-8 JSON object
against the fixed four-field schema.  A field whose JSON token does not fit its
type becomes NULL while the other fields survive (``57.0``, ``"57"`` and values
beyond 32 bits are NULL values); a JSON number in a text field becomes its
text; a timestamp is an ISO text with ``T`` or a space, a fraction of up to six
digits and an offset (``+02:00``, ``+0200``, ``+02`` or ``Z``), or a JSON number
of epoch seconds.  Other texts (a bare date, an hour alone, words) are NULL.  A
payload that is not exactly one JSON object decodes to four NULLs.

Spark's JSON reader stops after the first complete value, so text after an
object would go unseen.  The payload is therefore read as the first element of
an array that ends with a marker of our own: only a payload that is one whole
value leaves exactly that value and the marker.  The marker holds a hash of the
payload, so no payload can contain its own.

Catalyst rewrites every ``from_json(...).field`` reference into its own pruned
parse, so a plan that refers to the parsed value field by field parses the
payload once per reference.  :func:`parse_payloads` therefore produces it
inside a generator, whose output later projections and filters read as a plain
column: one parse per message, and the sensor filter stays above it instead of
adding a second parse below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.schemas import READING

# Event time is written with all six fraction digits and no offset (UTC).
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Texts that are read as event times.
TIMESTAMP_TEXT = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
                  r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z")

READING_FIELDS = [f.name for f in READING.fields]

_ELEMENTS = "array<struct<timestamp: variant, location: string, sensor_type: string, value: int, end: bigint>>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Texts that the JSON reader also gives for numbers written otherwise (7.10, 1e3, -0).
_REWRITTEN = r"\A(0|-?[0-9]+\.[0-9]+(E-?[0-9]+)?)\z"
_NUMBER_FIELD = r'(?<!\\)"(location|sensor_type)"(\s*:\s*)(-?[0-9][0-9.eE+-]*)'


def _marker(payload: Column) -> Column:
    return F.concat(F.lit('{"end":'), F.xxhash64(payload), F.lit("}"))


def _elements(payload: Column, schema: str = _ELEMENTS) -> Column:
    """The payload and the end marker as array elements; NULL if that is no valid JSON."""
    text = payload.cast("string")
    listed = F.when(F.is_valid_utf8(text), F.concat(F.lit("["), text, F.lit(","), _marker(payload), F.lit("]")))
    return F.from_json(listed, schema, _STRICT)


def _is_object(elements: Column, payload: Column) -> Column:
    """Whether the payload of :func:`_elements` is one JSON object and nothing else."""
    return F.coalesce((F.size(elements) == 2) & F.get(elements, 0).isNotNull()
                      & (F.get(elements, 1)["end"] == F.xxhash64(payload)), F.lit(False))


def _event_time(value: Column) -> Column:
    text = F.try_variant_get(value, "$", "string")
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp")))
             .when((kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL"),
                   F.try_variant_get(value, "$", "decimal(18,6)").cast("timestamp")))


def _text_field(item: Column, name: str, payload: Column) -> Column:
    """A text field; a number keeps its text as it was written.

    The few values that may have been rewritten are read again with such
    numbers in quotes.  Inside a JSON text every quote has a backslash, so only
    field names are found.
    """
    quoted = F.regexp_replace(payload.cast("string"), _NUMBER_FIELD, '"$1"$2"$3"')
    again = F.from_json(quoted, f"{name} string", _STRICT)[name]
    return F.when(item[name].rlike(_REWRITTEN), again).otherwise(item[name])


def _fields(elements: Column, payload: Column) -> list[Column]:
    ok, item = _is_object(elements, payload), F.get(elements, 0)
    fields = {"timestamp": _event_time(item["timestamp"]), "location": _text_field(item, "location", payload),
              "sensor_type": _text_field(item, "sensor_type", payload), "value": item["value"]}
    return [F.when(ok, fields[name]).alias(name) for name in READING_FIELDS]


PARSED = "_reading"


def parse_payloads(messages: DataFrame, keep: list[str], payload: str = "payload",
                   schema: str = _ELEMENTS) -> DataFrame:
    """``keep``, the payload and its parsed form (column ``_reading``), parsed once."""
    cols = list(dict.fromkeys([*keep, payload]))
    parsed = F.struct(_elements(F.col(payload), schema).alias(PARSED))
    return messages.select(*cols, F.inline(F.array(parsed)))


def decoded_columns(payload: str = "payload") -> list[Column]:
    """The four reading fields of a :func:`parse_payloads` result, NULL for non-objects."""
    return _fields(F.col(PARSED), F.col(payload))


def problem_column(payload: str = "payload") -> Column:
    """Why a payload of :func:`parse_payloads` is not a JSON object: null, empty, invalid_json or not_object.

    NULL for payloads that are JSON objects.  Bad UTF-8, text cut off and text
    after a complete value are invalid JSON; arrays, numbers, strings and
    literals are valid JSON that is not an object.  The second parse that tells
    these apart runs only for payloads that are no objects.
    """
    p = F.col(payload)
    values = _elements(p, "array<string>")
    return (F.when(_is_object(F.col(PARSED), p), F.lit(None).cast("string"))
             .when(p.isNull(), F.lit("null"))
             .when(F.length(p) == 0, F.lit("empty"))
             .when((F.size(values) == 2) & (F.get(values, 1) == _marker(p)), F.lit("not_object"))
             .otherwise(F.lit("invalid_json")))


#: Schema for :func:`parse_payloads` that keeps every top-level field, for :func:`field_types`.
ANY_FIELDS = "array<map<string, variant>>"


def field_types(payload: str = "payload") -> Column:
    """The distinct (field, type) pairs at the top level of a payload parsed with ``ANY_FIELDS``.

    Types are string, integer, decimal, boolean, null, array and object.  NULL
    for payloads that are not JSON objects.  A variant holds ``5.0`` like ``5``
    and an integer of 40 digits like ``1e40``, so such numbers are looked up in
    the text.
    """
    p, elements = F.col(payload), F.col(PARSED)
    end = F.try_variant_get(F.get(elements, 1)["end"], "$", "bigint")
    whole = (F.size(elements) == 2) & (end == F.xxhash64(p))

    def named(entry: Column, at: Column) -> Column:
        kind = F.schema_of_variant(entry["value"])
        text = F.get(F.map_values(F.get(_elements(p, "array<map<string, string>>"), 0)), at)
        name = (F.when(kind.isNull() | (kind == "VOID"), "null")
                .when(kind == "STRING", "string").when(kind == "BIGINT", "integer").when(kind == "BOOLEAN", "boolean")
                .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object")
                .when(text.rlike(r"\A-?[0-9]+\z"), "integer").otherwise("decimal"))
        return F.struct(entry["key"].alias("field"), name.alias("type"))

    return F.when(whole, F.array_distinct(F.transform(F.map_entries(F.get(elements, 0)), named)))


def encode_payload(timestamp: Column, location: Column, sensor_type: Column,
                   value: Column) -> Column:
    """One reading as UTF-8 JSON bytes, the inverse of :func:`decoded_columns`.

    The timestamp keeps all six fraction digits (the default JSON writer cuts
    them to milliseconds); NULL fields are left out, which decodes to NULL.
    """
    body = F.struct(F.date_format(timestamp, TIMESTAMP_FORMAT).alias("timestamp"),
                    location.alias("location"),
                    sensor_type.alias("sensor_type"),
                    value.alias("value"))
    return F.to_json(body).cast("binary")
