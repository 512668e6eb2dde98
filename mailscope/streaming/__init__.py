"""Structured Streaming jobs.

Sources are file streams over landing folders (or a single landed file), read
with fixed schemas; with a Kafka connector on the classpath the same jobs read
``format("kafka")`` through ``topic_stream(servers=...)``. Every query has its
own checkpoint folder, and sinks are either file sinks (exactly-once through
their commit log) or ``foreachBatch`` writers keyed by batch id, so a restart
neither loses nor repeats output.
"""
