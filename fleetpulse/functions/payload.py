"""Decoding message payloads: bytes -> typed reading fields.

A payload decodes only when it is valid UTF-8 and parses as one JSON object.
Inside an object, a key that is missing, null or of the wrong JSON type (a
quoted number, the string "yes" for a boolean) nulls only its own field; the
JSON token NaN is a number. Anything else - null, empty, not UTF-8, truncated,
an array, a bare number - leaves every field null but keeps the message.

Spark's `from_json` does almost all of this on the JVM. Its parser stops after
the first JSON value, so the text is parsed as the only element of a list,
where a second value shows. Keys are parsed as VARIANT, which keeps each
value's JSON type, and a value is kept only when that type is right (the event
time also accepts a JSON number, as its digits). That one parse settles nearly
every payload; `is_json_object` looks closer at the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, FloatType, LongType, StringType, StructField, StructType, VariantType,
)

CORRUPT_FIELD = "_unparsed"

# Text keys whose JSON value must itself be a string.
STRICT_TEXT_FIELDS = ("device_id", "camera_status")

# Text keys that also accept a JSON number, kept as its text (epoch numbers sent as event times).
NUMERIC_TEXT_FIELDS = ("timestamp",)

_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "false",
}

_OBJECT_PROBE = StructType([StructField(CORRUPT_FIELD, StringType(), True)])
_LIST_PROBE = StructType([StructField("w", ArrayType(StringType()), True), *_OBJECT_PROBE.fields])


NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _as_variant(field: StructField) -> bool:
    text = field.name in STRICT_TEXT_FIELDS + NUMERIC_TEXT_FIELDS and isinstance(field.dataType, StringType)
    return text or isinstance(field.dataType, (BooleanType, LongType, FloatType, DoubleType))


def _parsed_schema(schema: StructType) -> StructType:
    return StructType([StructField(f.name, VariantType(), True) if _as_variant(f) else f for f in schema.fields])


def parse_listed(value: Column, schema: StructType) -> Column:
    """`value` (bytes) parsed as the only element of the list `w`, plus the corrupt marker."""
    listed = StructType([StructField("w", ArrayType(_parsed_schema(schema)), True), *_OBJECT_PROBE.fields])
    return F.from_json(F.concat(F.lit('{"w":['), value.cast("string"), F.lit("]}")), listed, _PARSE_OPTIONS)


def is_plain_object(value: Column, listed: Column) -> Column:
    """True when `listed`, the parse of `value` by `parse_listed`, already shows exactly one JSON object.

    Only a bracket could end the list early and hide what follows, so texts
    with one are left to `is_json_object`, as are those with an odd value.
    """
    text = value.cast("string")
    return F.coalesce(
        listed[CORRUPT_FIELD].isNull() & (F.size(listed["w"]) == 1) & ~text.contains("]")
        & F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & F.is_valid_utf8(text),
        F.lit(False),
    )


def parse_payload(value: Column, schema: StructType) -> Column:
    """The fields of `value` (bytes) that parse against `schema`, whatever the rest holds."""
    schema = StructType([*_parsed_schema(schema).fields, *_OBJECT_PROBE.fields])
    return F.from_json(value.cast("string"), schema, _PARSE_OPTIONS).dropFields(CORRUPT_FIELD)


def is_json_object(value: Column) -> Column:
    """True when `value` is UTF-8 text holding exactly one JSON object.

    Spark's parser stops after the first JSON value, so the text is parsed
    inside a list, which must then have one element, and inside an object.
    What may follow a value differs between the two but for a comma, and a
    comma makes a second element, so nothing can follow the first value.
    """
    text = value.cast("string")
    listed = F.from_json(F.concat(F.lit('{"w":['), text, F.lit("]}")), _LIST_PROBE, _PARSE_OPTIONS)
    keyed = F.from_json(F.concat(F.lit('{"w":'), text, F.lit("}")), _OBJECT_PROBE, _PARSE_OPTIONS)
    return F.coalesce(
        F.is_valid_utf8(text)
        & F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
        & listed[CORRUPT_FIELD].isNull()
        & (F.size(listed["w"]) == 1)
        & keyed[CORRUPT_FIELD].isNull(),
        F.lit(False),
    )


def number_text(payload: Column, key: str, number: Column) -> Column:
    """The text of `number`, the VARIANT number under `key`, as the payload spells it.

    A whole number's digits are its text. A fraction or exponent is taken
    from the payload, as 1.50 and 1.5e12 would come out otherwise: the last
    spelling under a key of that name with the same value.
    """
    spelled = F.regexp_extract_all(payload.cast("string"), F.lit(rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(spelled, lambda x: x.try_cast("double") == F.variant_get(number, "$", "double"))
    plain = F.variant_get(number, "$", "string")
    whole = F.schema_of_variant(number) == F.lit("BIGINT")
    return F.when(whole, plain).otherwise(F.coalesce(F.try_element_at(same, F.lit(-1)), plain))


def decode_payload_columns(parsed: Column, schema: StructType, payload: Column) -> list[Column]:
    """One column per field of `schema` from the parsed fields, null where the JSON type is wrong."""
    columns = []
    for f in schema.fields:
        value = parsed[f.name]
        if _as_variant(f):
            kind = F.schema_of_variant(value)
            typed = F.variant_get(value, "$", f.dataType.simpleString())
            if isinstance(f.dataType, StringType):
                found = F.when(kind == F.lit("STRING"), typed)
                if f.name in NUMERIC_TEXT_FIELDS:
                    found = found.when(kind.rlike(NUMBER_KINDS), number_text(payload, f.name, value))
            elif isinstance(f.dataType, BooleanType):
                found = F.when(kind == F.lit("BOOLEAN"), typed)
            elif isinstance(f.dataType, LongType):
                found = F.when(kind == F.lit("BIGINT"), typed)
            else:
                found = F.when(kind.rlike(NUMBER_KINDS), typed)
            value = found
        columns.append(value.alias(f.name))
    return columns


def payload_key_types(value: Column) -> Column:
    """The top-level keys of a JSON object as an array of (payload_key, json_type), in the payload's order.

    Spark makes no VARIANT of an object that repeats a key, and one nested in
    the payload spoils the whole; only then do the values' texts tell the
    types. A number's text is then looked for behind its key, without quotes.
    """
    text = value.cast("string")
    typed = F.map_entries(F.from_json(text, "map<string,variant>", _PARSE_OPTIONS))
    plain = F.map_entries(F.from_json(text, "map<string,string>", _PARSE_OPTIONS))

    def kind(entry: Column) -> Column:
        name = F.schema_of_variant(entry["value"])
        return (
            F.when(name.isNull() | (name == "VOID"), "null").when(name.rlike(NUMBER_KINDS), "number")
            .when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array").otherwise(F.lower(name))
        )

    def bare(entry: Column) -> Column:
        return F.regexp_like(text, F.concat(F.lit(r'"\Q'), entry["key"], F.lit(r'\E"\s*:\s*\Q'), entry["value"], F.lit(r"\E")))

    def likely_kind(entry: Column) -> Column:
        shown = entry["value"]
        return (
            F.when(shown.isNull(), "null").when(shown.startswith("{"), "object").when(shown.startswith("["), "array")
            .when(~bare(entry), "string").when(shown.isin("true", "false"), "boolean")
            .when(shown.try_cast("double").isNotNull(), "number").otherwise("string")
        )

    def keyed(entries: Column, of) -> Column:
        return F.transform(entries, lambda e: F.struct(e["key"].alias("payload_key"), of(e).alias("json_type")))

    return F.coalesce(keyed(typed, kind), keyed(plain, likely_kind))
