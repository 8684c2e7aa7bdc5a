"""Structured Streaming jobs.

Captures can arrive arbitrarily late, so there is no watermark to expire state. The jobs therefore
keep their state in warehouse tables instead of Spark's state store, and write each micro-batch
idempotently: replaying a batch after a crash produces the same tables as processing it once.
"""
