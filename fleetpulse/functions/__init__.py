"""Column-level building blocks, all built from Spark's own SQL functions."""

from fleetpulse.functions.formats import (
    float_text,
    iso_micros_json_options,
    line_protocol,
    two_decimals_with_unit,
)
from fleetpulse.functions.payload import CORRUPT_FIELD, decode_payload_columns
from fleetpulse.functions.rules import anomaly_flag, device_kind, rule_flag
from fleetpulse.functions.timeparse import ISO_INSTANT_PATTERN, parse_iso_instant

__all__ = [
    "CORRUPT_FIELD",
    "ISO_INSTANT_PATTERN",
    "anomaly_flag",
    "decode_payload_columns",
    "device_kind",
    "float_text",
    "iso_micros_json_options",
    "line_protocol",
    "parse_iso_instant",
    "rule_flag",
    "two_decimals_with_unit",
]
