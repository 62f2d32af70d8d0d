"""Structured Streaming versions of the counting queries.

Each streaming query keeps its running aggregates in Spark's state store (in the query's
checkpoint folder) and emits, per micro-batch, the keys whose aggregates changed. Those
updates are appended to a log folder, one sub-folder per batch id, written at most once
so a replayed batch finds its finished output and skips it: progress, state and output stay consistent after a
stop, a failure or a lost executor, and no row is lost or counted twice. The current
result is the latest logged row of every key, read as an ordinary batch query.
"""
