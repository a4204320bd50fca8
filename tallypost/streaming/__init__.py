"""Tables maintained incrementally with Structured Streaming.

Receipts can arrive weeks late and must not be dropped, so a watermark cannot bound the state store.
State is instead kept in a partitioned table in shared storage, and each micro-batch appends rows only
for the affected keys. Results are independent of row order and batch boundaries.
"""
