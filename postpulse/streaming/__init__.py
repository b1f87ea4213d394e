"""Structured Streaming jobs.

Each job takes a streaming DataFrame, its sinks and a checkpoint location, and returns the running
query. By default it stops after processing available data; ``every="1 minute"`` keeps it running.

Late data is never dropped, which rules out watermarks, and without a watermark Spark's state store
grows without bound. These jobs therefore keep their state in date-partitioned tables and access
only the partitions that a batch affects.
"""
