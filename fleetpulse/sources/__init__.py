"""Readers and writers for the message log, the reading store and the export ledger.

Every reader declares its schema. File formats are the default, tested path;
a Kafka topic can feed the same jobs through `message_stream(kafka_options=...)`
when the Kafka connector is on the classpath.
"""

from fleetpulse.sources.tables import (
    message_stream,
    read_ledger,
    read_messages,
    read_store,
    store_stream,
    table_path,
)

__all__ = ["message_stream", "read_ledger", "read_messages", "read_store", "store_stream", "table_path"]
