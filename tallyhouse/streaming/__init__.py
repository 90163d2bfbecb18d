"""Structured Streaming jobs for late, duplicate and out-of-order data.

Late rows must never be dropped, so these jobs cannot use a watermark to bound their state. State that grows with the
number of transactions is therefore stored in tables instead of on the executors, and is updated once per micro-batch.
"""
