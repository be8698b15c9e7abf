"""Structured Streaming jobs that incrementally update tables as raw files arrive.

Corrections can arrive months late and must not be dropped, so no watermark could safely evict a key from Spark's state
store. State is kept in the target tables instead, and each micro-batch is merged into them.
"""
