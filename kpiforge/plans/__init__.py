"""Runnable jobs. Each takes a Spark session and the folder holding the input tables, reads what
it needs with explicit schemas, runs the operators and returns the result DataFrame. Jobs that
keep a table (segments, cleaned experiment tables, histories, outboxes) also write it under the
session's shared checkpoint folder and return the written rows.

Modules ending in SQL constants carry an equivalent query for DuckDB over the same tables; the
tests compare both."""
