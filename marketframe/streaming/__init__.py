"""Incremental and Structured Streaming versions of the ingest and valuation jobs.

Every job here keeps its progress in a folder inside the shared folder
(``spark.checkpoint.dir``), so a stopped job restarted on the same source
resumes where it stopped: stream offsets and state live in Structured
Streaming checkpoints, and every table write is keyed by the micro-batch or
input batch that produced it, so replaying a batch rewrites the same files
instead of adding rows twice.
"""
