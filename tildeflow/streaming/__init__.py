"""Structured Streaming jobs: continuous raw-line ingestion, conforming and release tracking.

Every job reads a landing folder of Parquet drops as a file stream and keeps
its progress in a checkpoint folder, so a stopped job resumes where it
stopped.  Sinks are either Spark's exactly-once file sink, or a
``foreachBatch`` writer that stores each micro-batch under its batch id with
overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it.
"""
