"""fleetpulse: Spark-native sensor telemetry.

Decodes device readings from a message log (batch or Structured Streaming),
flags anomalies, keeps an append-only reading store, answers fleet summaries
and newest-N dashboard views, and exports readings incrementally as
time-series line protocol.

Layout:
    functions/  Column-level building blocks (JSON decoding, ISO time parsing,
                anomaly rules, line-protocol and label formatting).
    operators/  DataFrame -> DataFrame operators over messages, the store and
                the export ledger.
    sources/    Readers and writers for the message log, the store and the
                ledger, with declared schemas.
    plans/      Named batch jobs that read table folders, run operators and
                write results.
    streaming/  Structured Streaming jobs: ingest, export, live dashboards.
"""

__version__ = "0.1.0"
