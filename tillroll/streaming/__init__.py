"""Structured Streaming jobs over the invoice feed and churn requests.

Sources are folders where deliveries land as Parquet files (one or more per
delivery batch); the stream picks files up in arrival order. Every sink is
idempotent per micro-batch (epoch): a micro-batch that is re-run after a
failure rewrites its own output instead of adding to it, and all state
(de-duplication keys, latest record per line) lives in the checkpoint, so a
stopped stream resumes where it left off without losing or repeating rows.
"""
