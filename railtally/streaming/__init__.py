"""Structured Streaming jobs that update tables incrementally as files arrive.

Counts can arrive months late and must never be dropped, so no job uses a watermark. Per-key aggregates are kept
in Spark's state store, and each micro-batch writes only the keys that it updates (`running_totals`). Delivered
files overwrite whole months in a versioned store, with a load ID based on the batch ID. In both cases, replaying
a batch after a restart is idempotent, and results don't depend on arrival order.
"""
