"""Structured Streaming jobs: continuous ingestion and upserts that survive
restarts.

Every job runs ``foreachBatch`` with a sink step that is idempotent per
micro-batch (a replayed batch rewrites the same rows), and keeps its
progress in a checkpoint folder on shared storage, so a stopped and
restarted job neither loses nor repeats input. A new process takes up the
tables that the last one left in storage.
"""
