"""Tables updated incrementally from batches of raw rows, without rereading earlier batches.

Updates are idempotent and independent of batch order, so recovering from a failure only requires reapplying the
batch.
"""
