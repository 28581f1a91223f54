"""Readers: Parquet tables, message logs, spool files and Avro files."""
