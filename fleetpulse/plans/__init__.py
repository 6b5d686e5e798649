"""Named jobs over a folder of tables.

Every job here takes `(spark, tables_dir)`: `tables_dir` holds
`sensor_messages.parquet`, `reading_store.parquet` and `export_ledger.parquet`.
Read-only jobs return a lazy DataFrame. Jobs that write (stores, exports,
streams) write under the session's shared checkpoint folder and return what
they wrote, read back.
"""
