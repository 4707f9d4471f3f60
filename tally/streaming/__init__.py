"""Structured Streaming jobs over the message topics.

Every stream reads broker records (Kafka on a cluster, or landed Parquet
files), drops replayed copies within a watermark, and reuses the table
transforms of ``tally.plans.messages``.  Every query writes through a
checkpoint, so a restart resumes at the last committed offsets; sinks are
either exactly-once file tables or ``foreachBatch`` writes made idempotent
by key or by batch id.
"""
