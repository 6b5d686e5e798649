"""Text renderings: line protocol, JSON options and dashboard labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.schemas import MEASUREMENT, UNKNOWN_DEVICE

# JSON writer options that keep microseconds and always print UTC with 'Z'.
ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def iso_micros_json_options() -> dict[str, str]:
    """JSON writer options for microsecond ISO-8601 UTC times."""
    return {"timestampFormat": ISO_MICROS_FORMAT, "timeZone": "UTC"}


def _non_finite(value: Column) -> Column:
    return F.isnan(value) | (F.abs(value) == F.lit(float("inf")))


def json_with_bare_non_finite(document: Column, float_columns: list[Column], names: list[str]) -> Column:
    """Write NaN and infinities of the named float keys as bare tokens (NaN, Infinity, -Infinity).

    Spark's JSON writer quotes them ("NaN"), which a reader would take for a
    string. Bare tokens are what JSON readers that accept non-finite numbers
    (Spark's own with allowNonNumericNumbers, Python's json) read back as
    numbers. Only rows holding such a value are rewritten.
    """
    pattern = '"(' + "|".join(names) + ')":"(NaN|Infinity|-Infinity)"'
    affected = F.lit(False)
    for column in float_columns:
        affected = affected | F.coalesce(_non_finite(column), F.lit(False))
    return F.when(affected, F.regexp_replace(document, pattern, '"$1":$2')).otherwise(document)


def _plain_decimal(text: Column) -> Column:
    """Rewrite scientific text ("2.47E8", "2.5e-07") as a plain decimal with the same digits."""
    pattern = r"^(-?)(\d)(?:\.(\d*))?[eE]\+?(-?\d+)$"
    sign = F.regexp_extract(text, pattern, 1)
    digits = F.concat(F.regexp_extract(text, pattern, 2), F.regexp_replace(F.regexp_extract(text, pattern, 3), "0+$", ""))
    exponent = F.regexp_extract(text, pattern, 4).cast("int")
    count = F.length(digits)
    whole = F.when(
        count <= exponent + 1,
        F.concat(F.call_function("rpad", digits, exponent + 1, F.lit("0")), F.lit(".0")),
    ).otherwise(
        F.concat(
            F.call_function("substr", digits, F.lit(1), exponent + 1),
            F.lit("."),
            F.call_function("substr", digits, exponent + 2),
        )
    )
    fraction = F.concat(F.lit("0."), F.call_function("repeat", F.lit("0"), -exponent - 1), digits)
    return F.concat(sign, F.when(exponent >= 0, whole).otherwise(fraction))


def float_text(value: Column) -> Column:
    """A 32-bit float as a shortest decimal that reads back as the same value.

    A text of at most six digits is the only one so short for its float, so
    Spark's own text is used where it has no more. Other values are rounded to
    1, 2, ... 9 digits, and the first text that reads back as the same float
    is taken. Integral values end in ".0".
    """
    number = value.cast("float")
    text = number.cast("string")
    short = (F.length(text) <= 7) & ~text.contains("E")  # six digits and a point
    rounded = F.transform(
        F.sequence(F.lit(0), F.lit(8)),
        lambda digits: F.call_function(
            "format_string", F.concat(F.lit("%."), digits.cast("string"), F.lit("e")), number.cast("double")
        ),
    )
    shortest = F.get(F.filter(rounded, lambda t: t.cast("float") == number), F.lit(0))
    return F.when(short | _non_finite(number), text).otherwise(_plain_decimal(shortest))


def escape_tag(value: Column) -> Column:
    """Escape space, comma and '=' with a backslash, as tag values require."""
    return F.regexp_replace(value, r"([ ,=])", r"\\$1")


def _number_field(name: str, value: Column) -> Column:
    return F.when(value.isNotNull() & ~_non_finite(value), F.concat(F.lit(f"{name}="), float_text(value)))


def _bool_field(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}="), F.when(value, F.lit("true")).otherwise(F.lit("false"))))


def line_protocol(
    device_id: Column,
    anomaly: Column,
    humidity: Column,
    motion: Column,
    temperature: Column,
    event_time: Column,
    measurement: str = MEASUREMENT,
) -> Column:
    """One line-protocol point: measurement, device tag, fields, optional nanosecond time.

    Fields are anomaly, humidity, motion and temperature in that order, each
    only when present (and, for numbers, finite). A point without an event
    time gets none, so the time-series store stamps it on arrival.
    """
    tag = escape_tag(F.coalesce(device_id, F.lit(UNKNOWN_DEVICE)))
    fields = F.concat_ws(
        ",",
        _bool_field("anomaly", anomaly),
        _number_field("humidity", humidity),
        _bool_field("motion", motion),
        _number_field("temperature", temperature),
    )
    stamp = F.when(event_time.isNotNull(), F.concat(F.lit(" "), (F.unix_micros(event_time) * F.lit(1000)).cast("string")))
    return F.concat(F.lit(f"{measurement},device_id="), tag, F.lit(" "), fields, F.coalesce(stamp, F.lit("")))


def two_decimals_with_unit(value: Column, unit: str) -> Column:
    """Widen to double, two decimals with halves away from zero, then the unit; '-' when null."""
    return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.format_string("%.2f", value.cast("double")), F.lit(unit)))
