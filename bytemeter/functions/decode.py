"""Decoding device records: binary JSON in, five typed message fields out.

A record decodes when its value is UTF-8 text of one JSON object. The five
fields are matched by exact name (``Timestamp`` is an unknown field, so the
time is NULL); other fields are ignored; absent and ``null`` fields are NULL.
A record is rejected when the value is NULL, empty or not a JSON object,
when ``timestamp`` or ``bytes`` is present but not a JSON integer that fits
in 64 bits (a string, a fraction, an exponent), or when ``timestamp`` lies
outside 0 to 253402300799 seconds (a time in milliseconds is caught here).

Rejected records are kept apart rather than archived as all-NULL rows: an
all-NULL row files under no hour, so it would be silently lost, and a
partly parsed one would put wrong values in the totals.

Everything runs inside the JVM: ``from_json`` parses against the fixed
schema and flags records it could not convert in a corrupt-record column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bytemeter import schemas

_CORRUPT = "_corrupt_record"

_PARSE_SCHEMA = T.StructType(schemas.MESSAGE.fields + [T.StructField(_CORRUPT, T.StringType())])

# Strict JSON: no single quotes, unquoted names, comments or NaN.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
}


def parse_value(value: Column) -> Column:
    """The parsed message struct, with the corrupt-record flag, of a binary value."""
    return F.from_json(value.cast("string"), _PARSE_SCHEMA, _JSON_OPTIONS)


def parse_value_as(value: Column, fields: str) -> Column:
    """A binary value's top-level fields, in the types that ``fields`` declares, with the corrupt-record flag."""
    return F.from_json(value.cast("string"), f"{fields}, {_CORRUPT} string", _JSON_OPTIONS)


def is_whole_object(value: Column, parsed: Column) -> Column:
    """True if a binary value is UTF-8 text of one JSON object, which was ``parsed`` in full."""
    text = value.cast("string")
    return F.is_valid_utf8(text) & parsed.getField(_CORRUPT).isNull() & is_one_object(text)


def text_fields(value: Column, names: list[str]) -> Column:
    """A struct of the named top-level fields of a binary value, each NULL unless it is text.

    All are NULL if the value is not one JSON object.
    """
    parsed = parse_value_as(value, ", ".join(f"{name} variant" for name in names))
    whole = is_whole_object(value, parsed)
    return F.struct(
        *[
            F.when(
                whole & (F.schema_of_variant(parsed.getField(name)) == "STRING"),
                F.try_variant_get(parsed.getField(name), "$", "string"),
            ).alias(name)
            for name in names
        ]
    )


def is_one_object(text: Column) -> Column:
    """True if nothing but white space follows the JSON object that ``text`` starts with.

    Nothing can follow if the first ``}`` is also the last character, as in most
    messages. Else the parser is asked. It stops at the object's end, so the text is
    also put into an array, where only a comma or ``]`` could follow unseen, and into
    an object, where only a comma or ``}`` could; a comma changes the array's length.
    Nothing passes both.
    """
    in_object = F.get_json_object(F.concat(F.lit('{"m":'), text, F.lit(',"last":1}')), "$.last")
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    ends_first = F.nullif(F.locate("}", text), F.lit(0)) == F.length(F.rtrim(text))
    return F.coalesce(ends_first | ((in_array == 1) & (in_object == "1")), F.lit(False))


def is_rejected(value: Column, parsed: Column) -> Column:
    """True for a record that does not decode; never NULL."""
    ts = parsed.getField("timestamp")
    return (
        value.isNull()
        | ~F.is_valid_utf8(value.cast("string"))
        | parsed.isNull()
        | parsed.getField(_CORRUPT).isNotNull()
        | ~is_one_object(value.cast("string"))
        | (ts.isNotNull() & ((ts < schemas.MIN_EVENT_SECONDS) | (ts > schemas.MAX_EVENT_SECONDS)))
    )


def with_decoded(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records with the five message fields and a ``rejected`` flag added.

    ``keep`` lists the record columns carried along (default: all of them).
    Works on batch and streaming DataFrames alike.
    """
    keep = records.columns if keep is None else keep
    # Parse inside a one-row generator: filters on the parsed fields then stay
    # above it instead of being pushed below and re-parsing every record.
    parsed = records.select(
        *keep,
        *([] if "value" in keep else ["value"]),
        F.inline(F.array(F.struct(parse_value(F.col("value")).alias("_m")))),
    )
    return parsed.select(
        *keep,
        *[F.col("_m").getField(c).alias(c) for c in schemas.MESSAGE_FIELDS],
        is_rejected(F.col("value"), F.col("_m")).alias("rejected"),
    )


def decode_messages(records: DataFrame) -> DataFrame:
    """The messages of records that decode, repeats included."""
    return with_decoded(records, keep=[]).where(~F.col("rejected")).select(*schemas.MESSAGE_FIELDS)


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that do not decode, with what identifies them in the topic."""
    return (
        with_decoded(records, keep=schemas.REJECT_COLUMNS)
        .where(F.col("rejected"))
        .select(*schemas.REJECT_COLUMNS)
    )
