"""Structured Streaming jobs.

Each `start_*` function takes a streaming DataFrame, an output folder and a
checkpoint folder, and returns the running StreamingQuery. The transforms are
the same functions the batch jobs use. Exactly-once output comes from the
checkpoint plus either the file sink's commit log or, for `foreachBatch`
sinks, per-batch attempt folders and an append-only commit log that a
replayed batch finds and skips (`fleetpulse.streaming.common`).
"""

from fleetpulse.streaming.alerts import start_anomaly_feed, start_heat_escalation
from fleetpulse.streaming.dashboard import start_device_counts, start_fleet_stats, start_recent
from fleetpulse.streaming.delivery import start_delivery_check
from fleetpulse.streaming.export import start_export
from fleetpulse.streaming.health import start_message_quality
from fleetpulse.streaming.ingest import start_ingest, start_ingest_to

__all__ = [
    "start_anomaly_feed",
    "start_delivery_check",
    "start_device_counts",
    "start_export",
    "start_fleet_stats",
    "start_heat_escalation",
    "start_ingest",
    "start_ingest_to",
    "start_message_quality",
    "start_recent",
]
