"""Structured Streaming versions of the 15-minute bucket counts and the alert job.

Both read an append-only event folder as a file stream, assign event-time buckets behind a
watermark (``delay``), and write each closed bucket once through ``foreachBatch`` into folders
keyed by micro-batch id, so a replayed batch after a failure rewrites nothing and a restart from
the checkpoint neither loses nor repeats buckets."""
