"""Structured Streaming jobs that incrementally update stored tables as data arrives.

Ledger lines can arrive years late and must still be counted, so no watermarks are used. Every merge is
order-independent and every write is idempotent, so results do not depend on micro-batch boundaries or
restarts.
"""
