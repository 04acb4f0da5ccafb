"""Structured Streaming versions of the jobs.

Every stream keeps its progress in a checkpoint folder under the shared
checkpoint location, so a stopped job resumes where it left off. Sinks are
either Spark's file sink (exactly-once through its commit log) or a
``foreachBatch`` whose effect is idempotent per micro-batch, so a batch
replayed after a failure changes nothing.
"""
