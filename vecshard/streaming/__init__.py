"""Structured Streaming jobs: signal subscriptions, hourly request rates, vector upserts and rebuilds.

Streams read folders of landing files with a fixed schema and keep their progress
in a checkpoint folder, so a stopped query resumes where it left off. Sinks are
either Spark's exactly-once file sink or ``foreachBatch`` writers whose effect is
idempotent (latest-wins tables, builds skipped once complete).
"""
