"""A plain-Python decoder of message payloads, row by row, to check the Spark decoding against."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import numpy as np

ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?")


def payload_object(value):
    """The payload as a dict, or None when it is not a UTF-8 JSON object."""
    if value is None or len(value) == 0:
        return None
    try:
        text = bytes(value).decode("utf-8")
        parsed = json.loads(text, parse_float=Spelled)
    except (UnicodeDecodeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def as_string(v):
    return v if isinstance(v, str) else None


class Spelled(float):
    """A fractional JSON number that remembers its text."""

    def __init__(self, text: str):
        self.text = text


def as_text(v):
    """Event-time text: strings as they are, JSON numbers as the payload spells them."""
    if isinstance(v, str):
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return str(v)
    if isinstance(v, Spelled):
        return v.text
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else "Infinity" if v > 0 else "-Infinity"
    return None


def as_float32(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    with np.errstate(over="ignore"):
        return float(np.float32(v))


def as_bool(v):
    return v if isinstance(v, bool) else None


def as_long(v):
    """Whole JSON numbers that fit a 64-bit integer."""
    if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63:
        return v
    return None


def as_double(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def decode(value):
    obj = payload_object(value)
    if obj is None:
        return (None,) * 6
    return (
        as_string(obj.get("device_id")),
        as_text(obj.get("timestamp")),
        as_float32(obj.get("temperature_celsius")),
        as_float32(obj.get("humidity_percent")),
        as_bool(obj.get("motion_detected")),
        as_string(obj.get("camera_status")),
    )


def decode_extended(value):
    obj = payload_object(value)
    if obj is None:
        return (None,) * 9
    return decode(value) + (as_long(obj.get("co2_ppm")), as_double(obj.get("pm25")), as_long(obj.get("battery_pct")))


def parse_time(text):
    """ISO-8601 text to epoch microseconds, or None."""
    if text is None:
        return None
    m = ISO.fullmatch(text)
    if not m:
        return None
    year, month, day, hour, minute, second = (int(g) for g in m.groups()[:6])
    fraction = (m.group(7) or ".")[1:7].ljust(6, "0")
    zone = m.group(8)
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        offset = sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    try:
        local = dt.datetime(year, month, day, hour, minute, second, int(fraction), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    instant = local - offset
    return (instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def is_anomaly(temperature):
    if temperature is None:
        return False
    return math.isnan(temperature) or temperature > 35.0
